-- Origins of entries whose page is exactly Home, one final slash removed.
SELECT CASE WHEN url LIKE '%/' THEN left(url, length(url) - 1) ELSE url END AS origin, count(*) AS entries
FROM site_registry WHERE page = 'Home' AND url IS NOT NULL
GROUP BY 1
