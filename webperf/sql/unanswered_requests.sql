WITH requests AS (
    SELECT entry_id, 'desktop' AS strategy, url FROM site_registry WHERE strategy.desktop
    UNION ALL
    SELECT entry_id, 'mobile' AS strategy, url FROM site_registry WHERE strategy.mobile
)
SELECT entry_id, strategy, url FROM requests q
WHERE NOT EXISTS (
    SELECT 1 FROM audit_responses r
    WHERE r.url = q.url AND r.strategy = q.strategy
      AND CAST(timezone('UTC', r.fetched_at) AS DATE) = DATE '2023-06-15'
)
