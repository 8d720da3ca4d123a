SELECT j.path, coalesce(z.zone_name, j.zone) AS zone, z.zone_ord, coalesce(z.n_zones, 0) AS n_zones,
    coalesce(z.zone_name, j.zone) IS DISTINCT FROM j.zone AS changed
FROM stored_journeys j LEFT JOIN journey_end_zones z ON z.path = j.path AND z.side = 'depart'
