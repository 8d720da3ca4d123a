-- Stop records with an id and a real position.
SELECT *, TRY_CAST(stop_lon AS DOUBLE) AS lon, TRY_CAST(stop_lat AS DOUBLE) AS lat
FROM stops
WHERE stop_id IS NOT NULL
    AND regexp_full_match(stop_lon, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    AND regexp_full_match(stop_lat, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    AND abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0)
