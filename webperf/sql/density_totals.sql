-- Histogram mass and bin-less rows per country, month, origin and metric.
WITH flat AS (
    SELECT country, year_month, origin,
           [
             {'metric': 'lcp', 'bins': largest_contentful_paint.histogram.bin},
             {'metric': 'fcp', 'bins': first_contentful_paint.histogram.bin},
             {'metric': 'dcl', 'bins': dom_content_loaded.histogram.bin},
             {'metric': 'onload', 'bins': onload.histogram.bin},
             {'metric': 'fp', 'bins': first_paint.histogram.bin},
             {'metric': 'fid', 'bins': first_input.delay.histogram.bin},
             {'metric': 'ttfb', 'bins': experimental.time_to_first_byte.histogram.bin},
             {'metric': 'cls', 'bins': layout_instability.cumulative_layout_shift.histogram.bin}
           ] AS metrics
    FROM field_histograms
),
per_metric AS (SELECT country, year_month, origin, unnest(metrics) AS m FROM flat)
SELECT country, year_month, origin, m.metric AS metric,
       coalesce(sum(coalesce(list_sum(list_transform(m.bins, lambda b: coalesce(b.density, 0.0))), 0.0)), 0.0) AS total,
       count(*) AS rows,
       count(*) FILTER (WHERE coalesce(len(m.bins), 0) = 0) AS empty_rows
FROM per_metric GROUP BY country, year_month, origin, m.metric
