SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY distance_m, feed_id, stop_id))::INT AS stop_rank,
    feed_id, stop_id, distance_m
FROM (
    SELECT *, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(lat - origin_lat) / 2), 2)
        + cos(radians(origin_lat)) * cos(radians(lat))
        * pow(sin(radians(lon - origin_lon) / 2), 2)))) AS distance_m
    FROM valid_requests JOIN stop_locations ON lat BETWEEN origin_lat - 0.02 AND origin_lat + 0.02
)
WHERE distance_m <= 2000
QUALIFY stop_rank <= 5
