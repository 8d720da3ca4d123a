SELECT zone_ord, hour_of_day, coalesce(requests, 0) AS n_requests, coalesce(calls, 0) AS n_calls,
    n_calls / requests AS calls_per_request, n_requests > 0 AND n_calls = 0 AS unserved
FROM (SELECT zone_ord, unnest(range(24))::INT AS hour_of_day FROM study_zones)
LEFT JOIN (
    SELECT zone_ord, (start_s // 3600 % 24)::INT AS hour_of_day, count(*) AS requests
    FROM study_zones JOIN valid_requests
        ON 2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(origin_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(origin_lat))
            * pow(sin(radians(origin_lon - lon) / 2), 2)))) <= radius_m
    GROUP BY ALL
) USING (zone_ord, hour_of_day)
LEFT JOIN (
    SELECT zone_ord, (arrival_s // 3600 % 24)::INT AS hour_of_day, count(*) AS calls
    FROM stops_in_zones JOIN timed_calls USING (feed_id, stop_id)
    GROUP BY ALL
) USING (zone_ord, hour_of_day)
