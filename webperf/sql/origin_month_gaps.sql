SELECT origin, min(year_month) AS first_month, max(year_month) AS last_month,
       count(DISTINCT year_month) AS months,
       (CAST(substr(max(year_month), 1, 4) AS INTEGER) - CAST(substr(min(year_month), 1, 4) AS INTEGER)) * 12
         + CAST(substr(max(year_month), 5, 2) AS INTEGER) - CAST(substr(min(year_month), 5, 2) AS INTEGER) + 1
         - count(DISTINCT year_month) AS missing
FROM field_histograms WHERE country = 'all' GROUP BY origin
