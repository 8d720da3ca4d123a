-- Located stops at which a known trip calls.
SELECT feed_id, stop_id, stop_name, lon, lat
FROM stop_locations
SEMI JOIN (SELECT * FROM stop_times SEMI JOIN trips USING (feed_id, trip_id)) USING (feed_id, stop_id)
