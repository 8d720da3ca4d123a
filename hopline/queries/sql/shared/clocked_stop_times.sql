-- Stop times with their arrival in seconds, or null for an invalid clock.
SELECT *,
    CASE WHEN regexp_full_match(arrival_time, ' *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *') THEN
        split_part(arrival_time, ':', 1)::BIGINT * 3600
        + split_part(arrival_time, ':', 2)::BIGINT * 60
        + split_part(arrival_time, ':', 3)::BIGINT
    END AS arrival_s
FROM stop_times
