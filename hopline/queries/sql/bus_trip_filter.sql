SELECT feed_id, trip_id, count(*) AS n_hops, avg(hop_m) AS mean_hop_m, max(hop_m) AS max_hop_m,
    3.6 * sum(hop_m) / nullif(sum(arrive_s - depart_s), 0) AS speed_kmh,
    avg(hop_m) <= 3000 AS is_bus
FROM (
    SELECT c.*, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS hop_m
    FROM timetable_connections c
    JOIN stop_locations a ON a.feed_id = c.feed_id AND a.stop_id = c.from_stop
    JOIN stop_locations b ON b.feed_id = c.feed_id AND b.stop_id = c.to_stop
)
GROUP BY feed_id, trip_id
