-- Per url, strategy and UTC day: usable audits, score range and mean LCP and TBT.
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
)
, resp AS (
    SELECT a.response_id, a.url, a.strategy, a.fetched_at, CAST(timezone('UTC', a.fetched_at) AS DATE) AS run_date,
           c.reason, CAST(json_extract_string(p.lh, '$.categories.performance.score') AS DOUBLE) AS score,
           NULLIF(CAST(json_extract_string(p.lh, '$.audits."largest-contentful-paint".numericValue') AS DOUBLE), 0) AS lcp,
           NULLIF(CAST(json_extract_string(p.lh, '$.audits."total-blocking-time".numericValue') AS DOUBLE), 0) AS tbt,
           json_extract_string(p.lh, '$.finalUrl') AS final_url,
           NULLIF(json_extract_string(p.le, '$.metrics.LARGEST_CONTENTFUL_PAINT_MS.category'), '') AS field_lcp
    FROM audit_responses a JOIN checked c USING (response_id) JOIN parts p USING (response_id)
)
SELECT url, strategy, run_date, count(*) AS audits, avg(score) AS mean_score, min(score) AS min_score,
       max(score) AS max_score, avg(lcp) AS mean_lcp, avg(tbt) AS mean_tbt
FROM resp WHERE reason IS NULL GROUP BY url, strategy, run_date
