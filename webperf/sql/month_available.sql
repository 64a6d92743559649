-- Months 202301..202401: published when the all-countries data has a row.
WITH months AS (
    SELECT strftime(d, '%Y%m') AS year_month
    FROM range(DATE '2023-01-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS t(d)
)
SELECT m.year_month, EXISTS (SELECT 1 FROM field_histograms h WHERE h.country = 'all' AND h.year_month = m.year_month) AS available
FROM months m
