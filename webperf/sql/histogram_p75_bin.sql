-- The bin holding the 75th percentile per country, month, origin and metric.
WITH flat AS (
    SELECT country, year_month, origin, form_factor.name AS form, effective_connection_type.name AS connection,
           [
             {'metric': 'lcp', 'key': 'LCP', 'bins': largest_contentful_paint.histogram.bin},
             {'metric': 'fcp', 'key': 'FCP', 'bins': first_contentful_paint.histogram.bin},
             {'metric': 'dcl', 'key': 'DCL', 'bins': dom_content_loaded.histogram.bin},
             {'metric': 'onload', 'key': 'OL', 'bins': onload.histogram.bin},
             {'metric': 'fp', 'key': 'FP', 'bins': first_paint.histogram.bin},
             {'metric': 'fid', 'key': 'FID', 'bins': first_input.delay.histogram.bin},
             {'metric': 'ttfb', 'key': 'TTFB', 'bins': experimental.time_to_first_byte.histogram.bin},
             {'metric': 'cls', 'key': 'CLS', 'bins': layout_instability.cumulative_layout_shift.histogram.bin}
           ] AS metrics
    FROM field_histograms
),
per_metric AS (SELECT country, year_month, origin, form, connection, unnest(metrics) AS m FROM flat),
bins AS (
    SELECT country, year_month, origin, form, connection, m.metric AS metric, m.key AS key,
           unnest(CASE WHEN len(m.bins) > 0 THEN m.bins ELSE [NULL] END) AS b
    FROM per_metric
),
rated AS (
    SELECT bins.*, b.start AS start, b."end" AS ended, b.density AS density,
           CASE WHEN b.start < t.min_value THEN 'good'
                WHEN b.start < t.max_value THEN 'average'
                WHEN b.start >= t.max_value THEN 'poor' END AS rating
    FROM bins LEFT JOIN metric_thresholds t ON t.metric = bins.key
)
,
summed AS (
    SELECT country, year_month, origin, metric, start, ended, sum(density) AS density
    FROM rated WHERE start IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT *, sum(coalesce(density, 0)) OVER (PARTITION BY country, year_month, origin, metric
                                               ORDER BY start, ended NULLS LAST ROWS UNBOUNDED PRECEDING) AS run,
              sum(coalesce(density, 0)) OVER (PARTITION BY country, year_month, origin, metric) AS total
    FROM summed
)
SELECT country, year_month, origin, metric,
       arg_min(start, (start, ended IS NULL, ended)) AS p75_start,
       arg_min(ended, (start, ended IS NULL, ended)) AS p75_end,
       any_value(total) AS total
FROM running WHERE total > 0 AND run >= 0.75 * total - 1e-12
GROUP BY country, year_month, origin, metric
