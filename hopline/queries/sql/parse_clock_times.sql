SELECT feed_id, trip_id, stop_sequence, arrival_time, arrival_s,
    CASE WHEN arrival_s < 86400 THEN arrival_s END AS same_day_s,
    printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) AS shifted_clock,
    printf('%02d:%02d:%02d', s // 3600 % 24, s // 60 % 60, s % 60) AS wrapped_clock
FROM (SELECT *, arrival_s + 300 AS s FROM clocked_stop_times)
