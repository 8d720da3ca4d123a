SELECT feed_id, stop_id, stop_name, lon, lat, {'type': 'Point', 'coordinates': [lon, lat]} AS location
FROM usable_stop_records
QUALIFY row_number() OVER (PARTITION BY feed_id, stop_id ORDER BY lon, lat, stop_name NULLS LAST) = 1
