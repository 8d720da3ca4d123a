SELECT feed_id, from_stop, to_stop, (depart_s // 3600)::INT AS service_hour, count(*) AS n_rides,
    min(depart_s) AS first_depart_s,
    min(arrive_s - depart_s) AS min_ride_s,
    avg(arrive_s - depart_s) AS mean_ride_s
FROM timetable_connections
GROUP BY ALL
