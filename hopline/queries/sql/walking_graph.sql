SELECT e.place_id, src, dst, first(e.length_m ORDER BY edge_key, e.length_m) AS length_m,
    min(e.length_m) AS shortest_m
FROM (
    SELECT place_id, src, dst, edge_key, length_m FROM street_edges
    UNION ALL SELECT place_id, dst, src, edge_key, length_m FROM street_edges
) e
JOIN street_nodes a ON a.place_id = e.place_id AND a.node_id = src
JOIN street_nodes b ON b.place_id = e.place_id AND b.node_id = dst
WHERE src <> dst
GROUP BY e.place_id, src, dst
