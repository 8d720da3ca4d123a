WITH inside AS (
    SELECT place_id, node_id
    FROM street_nodes n JOIN study_places p USING (place_id)
    WHERE abs(n.lat - p.lat) <= degrees(dist_m / 6371000)
        AND abs(n.lon - p.lon) <= degrees(dist_m / 6371000) / cos(radians(p.lat))
)
SELECT w.place_id, src, dst, length_m
FROM walking_graph w
JOIN inside a ON a.place_id = w.place_id AND a.node_id = src
JOIN inside b ON b.place_id = w.place_id AND b.node_id = dst
