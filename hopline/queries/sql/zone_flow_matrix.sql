SELECT a.zone_ord AS from_zone, b.zone_ord AS to_zone, count(*) AS n_journeys,
    avg(time_transport) AS mean_time_transport, avg(time_car) AS mean_time_car
FROM sound_journeys j
JOIN journey_end_zones a ON a.path = j.path AND a.side = 'depart'
JOIN journey_end_zones b ON b.path = j.path AND b.side = 'destination'
GROUP BY ALL
