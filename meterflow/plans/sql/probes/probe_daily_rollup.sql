SELECT monitor_id, model, utc_time::DATE AS day, count(*) AS checks,
       count(*) FILTER (status = 'operational') AS operational, count(*) FILTER (status = 'degraded') AS degraded,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'error') AS errors,
       coalesce(sum(latency_ms), 0)::BIGINT AS latency_sum, count(latency_ms) AS latency_count,
       coalesce(sum(ping_latency_ms), 0)::BIGINT AS ping_sum, count(ping_latency_ms) AS ping_count
FROM {{classified_probes}} GROUP BY 1, 2, 3
