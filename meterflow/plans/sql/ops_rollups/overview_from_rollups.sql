WITH pieces AS (
    SELECT level, platform, group_id, sum(successes) AS s, sum(tokens) AS t, sum(errors) AS e, sum(sla_errors) AS f,
           round(weighted_avg(duration_p50, successes))::INT AS p50, max(duration_p99) AS p99, max(duration_max) AS longest
    FROM {{ops_rollup_hourly}}
    WHERE hour_start >= TIMESTAMPTZ '2024-12-11 08:00:00+00' AND hour_start < TIMESTAMPTZ '2025-01-10 11:00:00+00'
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT level, platform, group_id, sum(successes), sum(tokens), sum(errors), sum(sla_errors),
           round(quantile_cont(duration_ms, 0.5)::DECIMAL(20,2))::INT,
           round(quantile_cont(duration_ms, 0.99)::DECIMAL(20,2))::INT, max(duration_ms)
    FROM {{scoped_traffic}}
    WHERE (utc_time >= '2024-12-11 07:10:00' AND utc_time < '2024-12-11 08:00:00')
       OR (utc_time >= '2025-01-10 11:00:00' AND utc_time < '2025-01-10 12:02:00')
    GROUP BY level, platform, group_id, year(utc_time)
)
SELECT level, platform, group_id, sum(s)::BIGINT AS successes, sum(t)::BIGINT AS tokens, sum(e)::BIGINT AS errors,
       sum(f)::BIGINT AS sla_errors,
       round(coalesce(sum(s) / nullif(sum(s + f), 0), 0)::DECIMAL(30,12), 4)::DECIMAL(10,4) AS sla,
       round(weighted_avg(p50, s))::INT AS duration_p50, max(p99) AS duration_p99, max(longest) AS duration_max
FROM pieces GROUP BY 1, 2, 3
