-- The readable journey files with their fields. A mistyped field is null.
SELECT path, written_at,
    CASE WHEN json_type(doc, '$.depart.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.depart.coordinates[1]')::DOUBLE END AS depart_lon,
    CASE WHEN json_type(doc, '$.depart.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.depart.coordinates[0]')::DOUBLE END AS depart_lat,
    CASE WHEN json_type(doc, '$.destination.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.destination.coordinates[1]')::DOUBLE END AS dest_lon,
    CASE WHEN json_type(doc, '$.destination.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.destination.coordinates[0]')::DOUBLE END AS dest_lat,
    CASE WHEN json_type(doc, '$.time_car') IN ('BIGINT', 'UBIGINT')
        OR json_type(doc, '$.time_car') = 'DOUBLE' AND TRY_CAST(doc ->> '$.time_car' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(doc ->> '$.time_car' AS BIGINT) END AS time_car,
    CASE WHEN json_type(doc, '$.time_transport') IN ('BIGINT', 'UBIGINT')
        OR json_type(doc, '$.time_transport') = 'DOUBLE' AND TRY_CAST(doc ->> '$.time_transport' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(doc ->> '$.time_transport' AS BIGINT) END AS time_transport,
    CASE WHEN json_type(doc, '$.ratio_car_transport') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.ratio_car_transport')::DOUBLE END AS ratio_car_transport,
    CASE WHEN json_type(doc, '$.stops_density') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '$.stops_density')::DOUBLE END AS stops_density,
    CASE WHEN json_type(doc, '$.zone') = 'VARCHAR' THEN doc ->> '$.zone' END AS zone,
    CASE WHEN json_type(doc, '$.steps') = 'ARRAY' THEN json_extract(doc, '$.steps[*]') END AS steps
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM journey_files)
WHERE path LIKE '%.json' AND path NOT LIKE '%/%' AND json_type(doc) = 'OBJECT'
