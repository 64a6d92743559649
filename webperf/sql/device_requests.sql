SELECT entry_id, 'desktop' AS strategy, url, brand, page FROM site_registry WHERE strategy.desktop
UNION ALL
SELECT entry_id, 'mobile' AS strategy, url, brand, page FROM site_registry WHERE strategy.mobile
