WITH dated AS (
    SELECT *, unnest(['daily', 'weekly']) AS report, unnest([utc_time::DATE, date_trunc('week', utc_time)::DATE]) AS period_start
    FROM {{logged_traffic}} WHERE NOT is_count_tokens
)
SELECT report, period_start, sum(d.successes)::BIGINT AS successes, sum(tokens)::BIGINT AS tokens,
       sum(d.sla_errors)::BIGINT AS sla_errors, sum(limited)::BIGINT AS limited,
       round(coalesce(sum(d.successes) / nullif(sum(d.successes + d.sla_errors), 0), 0)::DECIMAL(30,12), 4)::DECIMAL(10,4)
           AS sla,
       round(quantile_cont(duration_ms, 0.99)::DECIMAL(20,2))::INT AS duration_p99,
       if(sum(d.sla_errors) >= 10, (list(id ORDER BY utc_time DESC, id DESC) FILTER (d.sla_errors = 1))[:10], [])
           AS latest_error_ids
FROM dated d GROUP BY 1, 2
