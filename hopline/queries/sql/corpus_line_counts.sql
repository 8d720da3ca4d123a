SELECT table_name, feed_id,
    len(lines) - 1 AS n_lines,
    greatest(len([line FOR line IN lines IF line NOT IN ('', chr(13))]) - 1, 0) AS n_rows,
    (sum(n_lines) OVER (PARTITION BY table_name ORDER BY feed_id))::BIGINT AS running_lines
FROM (SELECT *, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines FROM feed_table_files)
WHERE table_name <> 'trips'
