SELECT feed_id, stop_id, min(arrival_s) AS first_s
FROM document_passages
WHERE arrival_s < 86400
GROUP BY ALL
