-- The zones that hold each end of each stored journey.
SELECT path, side, max(zone_ord) AS zone_ord, arg_max(zone_name, zone_ord) AS zone_name, count(*) AS n_zones
FROM (
    SELECT path, 'depart' AS side, depart_lon AS lon, depart_lat AS lat FROM stored_journeys
    UNION ALL SELECT path, 'destination', dest_lon, dest_lat FROM stored_journeys
) p
JOIN study_zones z
    ON 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(p.lat - z.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(p.lat))
        * pow(sin(radians(p.lon - z.lon) / 2), 2)))) <= z.radius_m
WHERE abs(p.lon) <= 180 AND abs(p.lat) <= 90
GROUP BY path, side
