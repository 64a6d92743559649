-- Field data of month 202312 for each registered home origin.
WITH origins AS (
    SELECT DISTINCT CASE WHEN url LIKE '%/' THEN left(url, length(url) - 1) ELSE url END AS origin
    FROM site_registry WHERE page = 'Home' AND url IS NOT NULL
)
SELECT o.origin,
       coalesce(bool_or(h.country = 'all'), false) AS in_all,
       count(DISTINCT h.country) FILTER (WHERE h.country <> 'all') AS countries,
       count(h.country) AS rows
FROM origins o LEFT JOIN field_histograms h ON h.origin = o.origin AND h.year_month = '202312'
GROUP BY o.origin
