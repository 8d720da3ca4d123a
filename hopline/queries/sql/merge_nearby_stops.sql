WITH RECURSIVE near AS (
    SELECT [a.feed_id, a.stop_id] AS stop, [b.feed_id, b.stop_id] AS other
    FROM stop_locations a JOIN stop_locations b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 30
), chained AS (
    SELECT * FROM near
    UNION SELECT chained.stop, near.other FROM chained JOIN near ON near.stop = chained.other
)
SELECT feed_id, stop_id, name[1] AS site_feed_id, name[2] AS site_stop_id,
    count(*) OVER site AS site_size, avg(lon) OVER site AS site_lon, avg(lat) OVER site AS site_lat
FROM stop_locations JOIN (SELECT stop, min(other) AS name FROM chained GROUP BY stop) ON stop = [feed_id, stop_id]
WINDOW site AS (PARTITION BY name)
