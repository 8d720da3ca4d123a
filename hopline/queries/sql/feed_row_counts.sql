SELECT grouping(feed) = 1 AS is_total, coalesce(feed, '') AS feed_id,
    count(*) FILTER (source = 'stops') AS n_stops,
    count(*) FILTER (source = 'trips') AS n_trips,
    count(*) FILTER (source = 'stop_times') AS n_stop_times
FROM (
    SELECT feed_id AS feed, 'stops' AS source FROM stops
    UNION ALL SELECT feed_id, 'trips' FROM trips
    UNION ALL SELECT feed_id, 'stop_times' FROM stop_times
)
GROUP BY ROLLUP (feed)
