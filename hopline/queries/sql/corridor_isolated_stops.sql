SELECT c.request_id, c.feed_id, c.stop_id, count(neighbour) AS n_outside
FROM corridor_stops c
LEFT JOIN (
    SELECT feed_id, from_stop AS stop_id, to_stop AS neighbour FROM timetable_connections
    UNION SELECT feed_id, to_stop, from_stop FROM timetable_connections
) USING (feed_id, stop_id)
LEFT JOIN corridor_stops inside
    ON inside.request_id = c.request_id AND inside.feed_id = c.feed_id AND inside.stop_id = neighbour
GROUP BY ALL
HAVING count(inside.stop_id) = 0
