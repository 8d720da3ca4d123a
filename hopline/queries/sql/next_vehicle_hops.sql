SELECT hop.*, call.arrival_s AS arrive_s
FROM (
    SELECT DISTINCT feed_id, stop_id AS from_stop, coalesce(next_stop, previous_stop) AS to_stop,
        arrival_s AS depart_s
    FROM document_passages
    WHERE arrival_s < 86400 AND to_stop <> from_stop
) hop
ASOF JOIN (SELECT DISTINCT feed_id, stop_id, arrival_s FROM document_passages WHERE arrival_s < 86400) call
    ON call.feed_id = hop.feed_id AND call.stop_id = hop.to_stop AND hop.depart_s <= call.arrival_s
