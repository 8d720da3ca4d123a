SELECT feed_id,
    max(path) FILTER (table_name = 'stops') AS stops_path,
    max(path) FILTER (table_name = 'trips') AS trips_path,
    max(path) FILTER (table_name = 'stop_times') AS stop_times_path,
    count(*) = 3 AS complete
FROM feed_table_files
WHERE feed_id <> ''
GROUP BY feed_id
HAVING stop_times_path IS NOT NULL
