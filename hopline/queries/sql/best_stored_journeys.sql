SELECT j.path, depart_lon, depart_lat, dest_lon, dest_lat, time_s AS arrival_s,
    count(*) OVER pair AS n_candidates
FROM stored_journeys j JOIN journey_steps s ON s.path = j.path AND step_no = len(steps)
WHERE depart_lon + depart_lat + dest_lon + dest_lat + time_s IS NOT NULL
    AND j.path IN (SELECT path FROM journey_steps WHERE mode = 'transport')
WINDOW pair AS (PARTITION BY depart_lon, depart_lat, dest_lon, dest_lat)
QUALIFY row_number() OVER (pair ORDER BY time_s, j.path DESC) = 1
