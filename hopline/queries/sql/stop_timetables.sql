SELECT feed_id, stop_id, stop_name, stop_lon, stop_lat, count(*) AS n_times,
    list(struct_pack(arrival_time, direction, next_stop, previous_stop)
        ORDER BY arrival_s NULLS LAST, arrival_time NULLS FIRST, direction NULLS FIRST,
            next_stop NULLS FIRST, previous_stop NULLS FIRST) AS times
FROM document_passages
GROUP BY ALL
