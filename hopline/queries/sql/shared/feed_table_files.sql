-- The file that stands for each table of each folder: the .txt, else the .csv.
SELECT regexp_replace(path, '/?[^/]*$', '') AS feed_id,
    regexp_extract(path, '(?:^|/)(stops|trips|stop_times)\.(?:txt|csv)$', 1) AS table_name,
    path, content,
    min(modified_at) OVER (PARTITION BY feed_id, table_name) AS first_seen
FROM feed_files
WHERE table_name <> ''
QUALIFY row_number() OVER (PARTITION BY feed_id, table_name ORDER BY path LIKE '%.txt' DESC) = 1
