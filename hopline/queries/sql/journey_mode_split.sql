SELECT path,
    count(*) FILTER (mode = 'transport') AS n_hops,
    count(*) FILTER (mode = 'transport' AND mode_before IS DISTINCT FROM 'transport') AS n_legs,
    coalesce(sum(took_s) FILTER (mode = 'transport'), 0)::BIGINT AS transport_s,
    coalesce(sum(took_s) FILTER (mode = 'walk'), 0)::BIGINT AS walk_s
FROM journey_steps SEMI JOIN sound_journeys USING (path)
GROUP BY path
