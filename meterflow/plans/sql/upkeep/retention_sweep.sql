WITH stored AS (
    SELECT 'usage_logs' AS table_name, timezone('UTC', created_at) AS moment, 90 AS period FROM usage_logs
    UNION ALL SELECT 'error_logs', timezone('UTC', created_at), 30 FROM error_logs
    UNION ALL SELECT 'probe_results', timezone('UTC', checked_at), 30 FROM probe_results
)
SELECT table_name, moment::DATE AS day,
       count(*) FILTER (moment >= TIMESTAMP '2025-01-10 12:00:00' - to_days(period)) AS kept, count(*) - kept AS deleted
FROM stored GROUP BY 1, 2
