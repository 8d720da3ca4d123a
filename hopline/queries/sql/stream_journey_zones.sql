SELECT coalesce(t.zone, '') AS zone, make_timestamp(epoch_us(written_at))::DATE AS written_day,
    count(*) AS n_journeys,
    sum(time_transport)::BIGINT AS total_time_transport,
    sum(time_car)::BIGINT AS total_time_car
FROM stored_journeys JOIN tag_journey_zones t USING (path)
GROUP BY 1, 2
