-- Metrics rows after replacing day 2023-06-15 (the same rows as one load): registry requests paired with
-- that day's usable responses, a fractional first-cpu-idle leaving no row.
WITH r AS (
    SELECT response_id, body,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM audit_responses
),
parts AS (
    SELECT response_id, body, j,
           j -> '$.lighthouseResult' AS lh,
           j -> '$.loadingExperience' AS le
    FROM r
),
entries AS (
    SELECT response_id, (lh -> '$.audits') -> k AS e
    FROM parts, unnest(CASE WHEN json_type(lh, '$.audits') = 'OBJECT' THEN json_keys(lh, '$.audits') ELSE [] END) AS t(k)
),
bad_entries AS (
    SELECT DISTINCT response_id FROM entries
    WHERE json_type(e) <> 'NULL' AND (
        json_type(e) <> 'OBJECT'
        OR coalesce(json_type(e, '$.title'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.description'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.displayValue'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.score'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR coalesce(json_type(e, '$.numericValue'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR coalesce(json_type(e, '$.details'), 'NULL') NOT IN ('NULL', 'OBJECT')
        OR coalesce(json_type(e, '$.details.type'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.details.overallSavingsMs'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR coalesce(json_type(e, '$.details.overallSavingsBytes'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    )
),
refs AS (
    SELECT response_id, json_extract(lh, '$.categories.performance.auditRefs[' || i || ']') AS ref
    FROM parts, range(CASE WHEN json_type(lh, '$.categories.performance.auditRefs') = 'ARRAY'
                           THEN CAST(json_array_length(lh, '$.categories.performance.auditRefs') AS BIGINT) ELSE 0 END) AS t(i)
),
null_refs AS (SELECT DISTINCT response_id FROM refs WHERE ref IS NULL OR json_type(ref) = 'NULL'),
bad_refs AS (
    SELECT DISTINCT response_id FROM refs
    WHERE json_type(ref) = 'OBJECT' AND coalesce(json_type(ref, '$.id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
),
metric_entries AS (
    SELECT response_id, (le -> '$.metrics') -> k AS e
    FROM parts, unnest(CASE WHEN json_type(le, '$.metrics') = 'OBJECT' THEN json_keys(le, '$.metrics') ELSE [] END) AS t(k)
    WHERE json_type(le) = 'OBJECT'
),
bad_metrics AS (
    SELECT DISTINCT response_id FROM metric_entries
    WHERE json_type(e) <> 'NULL' AND (
        json_type(e) <> 'OBJECT'
        OR coalesce(json_type(e, '$.category'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.percentile'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    )
),
checked AS (
    SELECT p.response_id,
        CASE
            WHEN p.body IS NULL THEN 'null_body'
            WHEN p.j IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(p.lh), 'NULL') <> 'OBJECT' THEN 'no_lighthouse'
            WHEN coalesce(json_type(p.lh, '$.audits'), 'NULL') <> 'OBJECT' THEN 'no_audits'
            WHEN coalesce(json_type(p.lh, '$.audits."max-potential-fid"'), 'NULL') <> 'OBJECT' THEN 'no_max_potential_fid'
            WHEN coalesce(json_type(p.lh, '$.configSettings'), 'NULL') <> 'OBJECT' THEN 'no_config'
            WHEN coalesce(json_type(p.lh, '$.categories'), 'NULL') <> 'OBJECT'
                 OR coalesce(json_type(p.lh, '$.categories.performance'), 'NULL') <> 'OBJECT' THEN 'no_performance'
            WHEN coalesce(json_type(p.lh, '$.categories.performance.auditRefs'), 'NULL') <> 'ARRAY' THEN 'no_refs'
            WHEN p.response_id IN (SELECT response_id FROM null_refs) THEN 'null_ref'
            WHEN coalesce(json_type(p.lh, '$.finalUrl'), 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(json_type(p.lh, '$.configSettings.emulatedFormFactor'), 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(json_type(p.lh, '$.configSettings.formFactor'), 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(json_type(p.lh, '$.categories.performance.score'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR (json_type(p.le) = 'OBJECT' AND coalesce(json_type(p.le, '$.overall_category'), 'NULL') NOT IN ('NULL', 'VARCHAR'))
              OR p.response_id IN (SELECT response_id FROM bad_entries)
              OR p.response_id IN (SELECT response_id FROM bad_refs)
              OR p.response_id IN (SELECT response_id FROM bad_metrics) THEN 'bad_type'
        END AS reason
    FROM parts p
),
requests AS (
    SELECT entry_id, 'desktop' AS strategy, url, brand, page FROM site_registry WHERE strategy.desktop
    UNION ALL
    SELECT entry_id, 'mobile' AS strategy, url, brand, page FROM site_registry WHERE strategy.mobile
),
pairs AS (
    SELECT q.entry_id, q.brand, q.page, q.url AS site, a.response_id
    FROM requests q JOIN audit_responses a ON a.url = q.url AND a.strategy = q.strategy
    WHERE CAST(timezone('UTC', a.fetched_at) AS DATE) = DATE '2023-06-15'
),
lab AS (
SELECT c.response_id, json_extract_string(p.lh, '$.configSettings.emulatedFormFactor') AS Device,
       CAST(json_extract_string(p.lh, '$.categories.performance.score') AS DOUBLE) AS Score,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."first-contentful-paint".numericValue') AS DOUBLE), 0) AS Lab_FCP,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."first-meaningful-paint".numericValue') AS DOUBLE), 0) AS Lab_FMP,
       CASE WHEN CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE) <> 0 AND CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE) = floor(CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE)) THEN CAST(CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE) AS BIGINT) END AS Lab_FCPUIdle,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."speed-index".numericValue') AS DOUBLE), 0) AS Lab_SpeedIndex,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."interactive".numericValue') AS DOUBLE), 0) AS Lab_TTI,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."estimated-input-latency".numericValue') AS DOUBLE), 0) AS Lab_InputLatency,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."server-response-time".numericValue') AS DOUBLE), 0) AS Lab_TTFB,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."render-blocking-resources".numericValue') AS DOUBLE), 0) AS Lab_RenderBlocking,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."total-blocking-time".numericValue') AS DOUBLE), 0) AS Lab_TBT,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."cumulative-layout-shift".numericValue') AS DOUBLE), 0) AS Lab_CLS,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."largest-contentful-paint".numericValue') AS DOUBLE), 0) AS Lab_LCP,
       NULLIF(CAST(json_extract_string(p.lh, '$.audits."max-potential-fid".numericValue') AS DOUBLE), 0) AS max_potential_fid,
       NOT coalesce(CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE) <> 0 AND CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE) <> floor(CAST(json_extract_string(p.lh, '$.audits."first-cpu-idle".numericValue') AS DOUBLE)), false) AS fcp_idle_whole,
       coalesce(json_type(p.le), 'NULL') <> 'NULL' AS has_loading
    FROM checked c JOIN parts p USING (response_id) WHERE c.reason IS NULL
),
field AS (
SELECT c.response_id, coalesce(json_type(p.le), 'NULL') <> 'NULL' AS has_loading,
       NULLIF(json_extract_string(p.le, '$.metrics.CUMULATIVE_LAYOUT_SHIFT_SCORE.category'), '') AS Loading_CLS_Category,
       CASE WHEN NULLIF(CAST(json_extract_string(p.le, '$.metrics.CUMULATIVE_LAYOUT_SHIFT_SCORE.percentile') AS DOUBLE), 0) = floor(NULLIF(CAST(json_extract_string(p.le, '$.metrics.CUMULATIVE_LAYOUT_SHIFT_SCORE.percentile') AS DOUBLE), 0)) THEN CAST(CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.CUMULATIVE_LAYOUT_SHIFT_SCORE.percentile') AS DOUBLE), 0) AS BIGINT) AS VARCHAR) ELSE CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.CUMULATIVE_LAYOUT_SHIFT_SCORE.percentile') AS DOUBLE), 0) AS VARCHAR) END AS Loading_CLS,
       NULLIF(json_extract_string(p.le, '$.metrics.FIRST_CONTENTFUL_PAINT_MS.category'), '') AS Loading_FCP_Category,
       CASE WHEN NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) = floor(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0)) THEN CAST(CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) AS BIGINT) AS VARCHAR) ELSE CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) AS VARCHAR) END AS Loading_FCP,
       NULLIF(json_extract_string(p.le, '$.metrics.FIRST_INPUT_DELAY_MS.category'), '') AS Loading_FID_Category,
       CASE WHEN NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_INPUT_DELAY_MS.percentile') AS DOUBLE), 0) = floor(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_INPUT_DELAY_MS.percentile') AS DOUBLE), 0)) THEN CAST(CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_INPUT_DELAY_MS.percentile') AS DOUBLE), 0) AS BIGINT) AS VARCHAR) ELSE CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.FIRST_INPUT_DELAY_MS.percentile') AS DOUBLE), 0) AS VARCHAR) END AS Loading_FID,
       NULLIF(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.category'), '') AS Loading_LCP_Category,
       CASE WHEN NULLIF(CAST(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) = floor(NULLIF(CAST(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0)) THEN CAST(CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) AS BIGINT) AS VARCHAR) ELSE CAST(NULLIF(CAST(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.percentile') AS DOUBLE), 0) AS VARCHAR) END AS Loading_LCP,
       NULLIF(json_extract_string(p.le, '$.overall_category'), '') AS Loading_Overall_Category
FROM checked c JOIN parts p USING (response_id) WHERE c.reason IS NULL
)
SELECT DATE '2023-06-15' AS Data, x.brand AS Brand, x.page AS Page, x.site AS Site, l.Device, l.Score,
       l.Lab_FCP, l.Lab_FMP, l.Lab_FCPUIdle, l.Lab_SpeedIndex, l.Lab_TTI, l.Lab_InputLatency, l.Lab_TTFB,
       l.Lab_RenderBlocking, l.Lab_TBT, l.Lab_CLS, l.Lab_LCP,
       f.Loading_CLS_Category, f.Loading_CLS, f.Loading_FCP_Category, f.Loading_FCP,
       f.Loading_FID_Category, f.Loading_FID, f.Loading_LCP_Category, f.Loading_LCP, f.Loading_Overall_Category,
       CASE WHEN l.has_loading THEN l.max_potential_fid END AS Lab_FID
FROM pairs x JOIN lab l USING (response_id) JOIN field f USING (response_id)
WHERE l.fcp_idle_whole
