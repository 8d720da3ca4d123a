SELECT feed_id, stop_id, count(*) AS n_calls, min(arrival_s) AS first_s, max(arrival_s) AS last_s,
    avg(gap_s) AS mean_headway_s, max(gap_s) AS max_headway_s
FROM headways
GROUP BY ALL
