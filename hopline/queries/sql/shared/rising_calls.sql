-- The timed calls on each trip's longest run of times that never fall; of several, on that with the earliest calls.
WITH RECURSIVE timed AS (
    SELECT feed_id, trip_id, n, time_s FROM numbered_calls WHERE time_s IS NOT NULL
), falling AS (
    SELECT DISTINCT feed_id, trip_id FROM timed
    QUALIFY time_s < lag(time_s) OVER (PARTITION BY feed_id, trip_id ORDER BY n)
), runs AS (
    SELECT *, 1 AS length, [n] AS members FROM timed SEMI JOIN falling USING (feed_id, trip_id)
    UNION ALL
    SELECT c.feed_id, c.trip_id, c.n, c.time_s, r.length + 1, min([c.n] || r.members)
    FROM runs r JOIN timed c ON c.feed_id = r.feed_id AND c.trip_id = r.trip_id AND c.n < r.n AND c.time_s <= r.time_s
    GROUP BY ALL
), longest AS (
    SELECT feed_id, trip_id, first(members ORDER BY length DESC, members) AS members FROM runs GROUP BY ALL
)
SELECT timed.* FROM timed LEFT JOIN longest USING (feed_id, trip_id)
WHERE members IS NULL OR list_contains(members, n)
