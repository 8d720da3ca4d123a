-- Each located stop with every zone that holds it.
SELECT z.zone_ord, s.feed_id, s.stop_id
FROM study_zones z JOIN stop_locations s
    ON 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(s.lat - z.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(s.lat))
        * pow(sin(radians(s.lon - z.lon) / 2), 2)))) <= z.radius_m
