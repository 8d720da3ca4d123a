-- Each timed call with the gap since the stop's previous distinct time; null for a first or equal time.
SELECT *, nullif(arrival_s - lag(arrival_s) OVER (PARTITION BY feed_id, stop_id ORDER BY arrival_s), 0) AS gap_s
FROM timed_calls
