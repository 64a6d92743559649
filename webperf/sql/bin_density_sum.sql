-- Density sums per metric, month, origin, form, connection and bin over all countries.
WITH flat AS (
    SELECT year_month, origin, form_factor.name AS form, effective_connection_type.name AS connection,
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
per_metric AS (SELECT year_month, origin, form, connection, unnest(metrics) AS m FROM flat),
bins AS (
    SELECT year_month, origin, form, connection, m.metric AS metric,
           unnest(CASE WHEN len(m.bins) > 0 THEN m.bins ELSE [NULL] END) AS b
    FROM per_metric
)
SELECT metric, year_month, origin, form, connection, b.start AS start, b."end" AS ended, sum(b.density) AS density
FROM bins GROUP BY metric, year_month, origin, form, connection, b.start, b."end"
