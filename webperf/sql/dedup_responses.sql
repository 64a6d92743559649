-- One row per set of delivered copies, keeping the first landed (then smallest id).
SELECT arg_min(response_id, (landed_at, response_id)) AS response_id, url, strategy, fetched_at,
       min(landed_at) AS landed_at, count(*) AS copies
FROM audit_responses GROUP BY url, strategy, fetched_at, body
