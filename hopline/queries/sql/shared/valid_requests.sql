-- Each routable request once.
SELECT DISTINCT r.*, v.start_s
FROM travel_requests r JOIN validate_requests v USING (request_id)
WHERE verdict = 'ok'
