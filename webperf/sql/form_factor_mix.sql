-- Each form's share of an origin's LCP density per country and month.
WITH bins AS (
    SELECT country, year_month, origin, form_factor.name AS form, unnest(largest_contentful_paint.histogram.bin) AS b
    FROM field_histograms
),
sums AS (
    SELECT country, year_month, origin, form, sum(b.density) AS density
    FROM bins WHERE b.density IS NOT NULL GROUP BY ALL HAVING sum(b.density) > 0
)
SELECT country, year_month, origin, form, density,
       density / sum(density) OVER (PARTITION BY country, year_month, origin) AS share
FROM sums
