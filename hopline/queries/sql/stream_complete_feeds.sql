SELECT feed_id, max(first_seen) AS ready_at,
    (SELECT count(*) FROM feed_files f WHERE regexp_replace(f.path, '/?[^/]*$', '') = feed_id) AS n_files
FROM feed_table_files
WHERE feed_id <> ''
GROUP BY feed_id
HAVING count(*) = 3
