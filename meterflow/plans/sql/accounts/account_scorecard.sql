WITH outcomes AS (
    SELECT account_id, created_at, id, 1::DOUBLE AS value, first_token_ms::DOUBLE AS ms FROM usage_logs
    UNION ALL SELECT account_id, created_at, id, 0, NULL FROM error_logs WHERE status_code >= 400
),
histories AS (
    SELECT account_id, list(value ORDER BY created_at, value DESC, id) AS results,
           list(ms ORDER BY created_at, id) FILTER (ms > 0) AS samples
    FROM outcomes GROUP BY 1
),
averaged AS (
    SELECT id, platform, priority,
           list_reduce(list_prepend(1::DOUBLE, results), lambda mean, x: 0.2 * x + 0.8 * mean) AS success_rate,
           round(list_reduce(samples, lambda mean, x: 0.2 * x + 0.8 * mean), 9) AS latency
    FROM accounts LEFT JOIN histories ON account_id = id WHERE deleted_at IS NULL AND status = 'active' AND schedulable
)
SELECT id AS account_id, platform, success_rate, latency,
       coalesce((max(priority) OVER w - priority) / nullif(max(priority) OVER w - min(priority) OVER w, 0), 1)
       + 0.8 * success_rate + 1.7
       + 0.5 * coalesce((max(latency) OVER w - latency) / nullif(max(latency) OVER w - min(latency) OVER w, 0), 0.5) AS score
FROM averaged WINDOW w AS (PARTITION BY platform)
