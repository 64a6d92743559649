SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, count(*) AS total,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 24 * 3600000000) AS late,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM audit_responses GROUP BY 1
