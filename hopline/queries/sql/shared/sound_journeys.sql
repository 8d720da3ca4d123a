-- The stored journeys that pass the audit.
SELECT j.* FROM stored_journeys j JOIN audit_journeys USING (path) WHERE verdict = 'ok'
