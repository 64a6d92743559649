-- Requests paired with the responses fetched on 2023-06-15 (UTC) for their url and device.
WITH requests AS (
    SELECT entry_id, 'desktop' AS strategy, url, brand, page FROM site_registry WHERE strategy.desktop
    UNION ALL
    SELECT entry_id, 'mobile' AS strategy, url, brand, page FROM site_registry WHERE strategy.mobile
)
SELECT q.entry_id, r.response_id, q.url, q.strategy, q.brand, q.page
FROM requests q JOIN audit_responses r ON r.url = q.url AND r.strategy = q.strategy
WHERE CAST(timezone('UTC', r.fetched_at) AS DATE) = DATE '2023-06-15'
