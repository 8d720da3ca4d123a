SELECT a.request_id, link.*
FROM (
    SELECT feed_id, from_stop, to_stop, count(*) AS n_rides, min(arrive_s - depart_s) AS min_ride_s
    FROM timetable_connections
    GROUP BY ALL
) link
JOIN corridor_stops a ON a.feed_id = link.feed_id AND a.stop_id = from_stop
JOIN corridor_stops b ON b.feed_id = link.feed_id AND b.stop_id = to_stop AND b.request_id = a.request_id
