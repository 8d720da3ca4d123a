-- One row per step of a stored journey, with the step before it.
SELECT path, step_no, mode,
    CASE WHEN regexp_full_match(clock, ' *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *') THEN
        split_part(clock, ':', 1)::BIGINT * 3600
        + split_part(clock, ':', 2)::BIGINT * 60
        + split_part(clock, ':', 3)::BIGINT
    END AS time_s,
    lag(mode) OVER journey AS mode_before,
    time_s - lag(time_s) OVER journey AS took_s
FROM (
    SELECT path, step_no, step ->> '$.time' AS clock, step ->> '$.wentBy' AS mode
    FROM (SELECT path, unnest(steps) AS step, generate_subscripts(steps, 1) AS step_no FROM stored_journeys)
)
WINDOW journey AS (PARTITION BY path ORDER BY step_no)
