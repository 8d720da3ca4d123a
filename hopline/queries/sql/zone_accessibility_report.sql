SELECT coalesce(t.zone, '') AS zone, count(*) AS n_journeys,
    avg(time_car) AS mean_time_car, avg(time_transport) AS mean_time_transport,
    median(ratio_car_transport) AS median_ratio,
    count(*) FILTER (time_transport < time_car) AS transit_wins,
    avg(stops_density) AS mean_density,
    CASE WHEN count(DISTINCT stops_density) > 1 AND count(DISTINCT ratio_car_transport) > 1
        THEN corr(stops_density, ratio_car_transport) END AS density_ratio_corr
FROM sound_journeys JOIN tag_journey_zones t USING (path)
GROUP BY 1
