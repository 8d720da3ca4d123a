SELECT zone_ord, zone_name, count(stop_id) AS n_stops, count(DISTINCT feed_id) AS n_feeds,
    count(*) FILTER (zone_ord = winner) AS n_assigned,
    CASE WHEN radius_m > 0 THEN count(stop_id) / (pi() * pow(radius_m / 1000, 2)) END AS stops_per_km2
FROM study_zones
LEFT JOIN (
    SELECT *, max(zone_ord) OVER (PARTITION BY feed_id, stop_id) AS winner FROM stops_in_zones
) USING (zone_ord)
GROUP BY zone_ord, zone_name, radius_m
