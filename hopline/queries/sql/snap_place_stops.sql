SELECT *, row_number() OVER (PARTITION BY place_id, node_id ORDER BY feed_id, stop_id) = 1 AS is_first
FROM (
    SELECT place_id, feed_id, stop_id, node_id,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(n.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(n.lat))
            * pow(sin(radians(n.lon - s.lon) / 2), 2)))) AS snap_m
    FROM stops_near_places s JOIN street_nodes n USING (place_id)
    WHERE distance_m <= dist_m
    QUALIFY row_number() OVER (PARTITION BY place_id, feed_id, stop_id ORDER BY snap_m, node_id) = 1
)
