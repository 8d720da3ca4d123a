SELECT place_id, (row_number() OVER place)::INT AS marker_no, feed_id, stop_id, stop_name AS popup,
    lon, lat, distance_m, first_value(lon) OVER place AS map_lon, first_value(lat) OVER place AS map_lat
FROM stops_near_places
WHERE distance_m <= 2000
WINDOW place AS (PARTITION BY place_id ORDER BY distance_m, feed_id, stop_id)
