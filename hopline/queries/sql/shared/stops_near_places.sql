-- Each place with the stored stops in a wide band of latitude around it, and their distance.
SELECT p.place_id, p.dist_m, s.*,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(s.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(s.lat))
        * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS distance_m
FROM study_places p JOIN stored_stops s ON abs(s.lat - p.lat) <= greatest(p.dist_m, 2000) / 100000
