WITH hours AS (
    SELECT timezone('UTC', date_trunc('hour', utc_time)) AS hour_start,
           round((100 * sum(sla_errors) / sum(successes + sla_errors))::DECIMAL(30,10), 2)::DECIMAL(12,2) AS error_percent,
           round((100 * sum(upstream_other) / sum(successes + sla_errors))::DECIMAL(30,10), 2)::DECIMAL(12,2)
               AS upstream_percent,
           round(quantile_cont(first_token_ms, 0.99)::DECIMAL(20,2))::INT AS first_token_p99
    FROM {{logged_traffic}} WHERE NOT is_count_tokens GROUP BY 1 HAVING sum(successes + sla_errors) > 0
),
scored AS (
    SELECT *, round((30 + 0.35 * (
                  least(100, greatest(0, 100 * (10 - greatest(error_percent, upstream_percent)) / 9))
                  + least(100, greatest(0, 100 * (3000 - coalesce(first_token_p99, 0)::DOUBLE) / 2000))
              ))::DECIMAL(20,9))::INT AS health
    FROM hours
)
SELECT *, list_filter([
           CASE WHEN error_percent > 3 THEN 'errors_critical' WHEN error_percent > 0.5 THEN 'errors_warning' END,
           CASE WHEN error_percent > 10 THEN 'sla_critical' WHEN error_percent > 2 THEN 'sla_warning' END,
           CASE WHEN upstream_percent > 5 THEN 'upstream_critical' WHEN upstream_percent > 2 THEN 'upstream_warning' END,
           CASE WHEN first_token_p99 > 500 THEN 'first_token_warning' END,
           CASE WHEN health < 60 THEN 'health_critical' WHEN health < 90 THEN 'health_warning' END
       ], lambda finding: finding IS NOT NULL) AS findings
FROM scored
