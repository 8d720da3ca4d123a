-- Each feed's running trips and their rides, on every day from its first to its last with service.
WITH per_trip AS (
    SELECT feed_id, trip_id, count(*) AS n_rides, sum(arrive_s - depart_s) AS vehicle_s,
        min(depart_s) AS first_s, max(arrive_s) AS last_s
    FROM timetable_connections GROUP BY ALL
), days AS (
    SELECT feed_id, service_date, count(*) AS n_trips, sum(n_rides)::BIGINT AS n_rides,
        sum(vehicle_s)::BIGINT AS vehicle_s, min(first_s) AS first_s, max(last_s) AS last_s
    FROM (SELECT DISTINCT feed_id, trip_id, service_date
          FROM trip_services JOIN service_dates USING (feed_id, service_id))
    JOIN per_trip USING (feed_id, trip_id) GROUP BY ALL
), served AS (
    SELECT feed_id, service_date, count(DISTINCT stop_id) AS n_stops
    FROM (SELECT DISTINCT feed_id, service_id, unnest([from_stop, to_stop]) AS stop_id
          FROM timetable_connections JOIN trip_services USING (feed_id, trip_id))
    JOIN service_dates USING (feed_id, service_id) GROUP BY ALL
), spans AS (
    SELECT feed_id, unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM days GROUP BY feed_id
)
SELECT feed_id, service_date, coalesce(n_trips, 0) AS n_trips, coalesce(n_rides, 0) AS n_rides,
    coalesce(n_stops, 0) AS n_stops, coalesce(vehicle_s, 0) AS vehicle_s, first_s, last_s
FROM spans LEFT JOIN days USING (feed_id, service_date) LEFT JOIN served USING (feed_id, service_date)
