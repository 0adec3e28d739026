WITH scoped AS (
    SELECT * REPLACE (unnest([platform, 'all']) AS platform) FROM {{logged_traffic}}
    WHERE NOT is_count_tokens AND successes + errors > 0 AND utc_time >= '2024-10-01' AND utc_time < '2025-01-10 12:00:00'
),
minutes AS (
    SELECT platform, date_trunc('minute', utc_time) AS minute, count(*) AS n, sum(tokens) AS t,
           minute = '2025-01-10 11:59:00' AS is_last
    FROM scoped GROUP BY 1, 2
),
rates AS (
    SELECT platform, sum(n)::BIGINT AS requests, sum(t)::BIGINT AS tokens,
           sum(if(is_last, n, 0)) / 60 AS current_qps, max(n) / 60 AS peak_qps, sum(n) / (101.5 * 86400) AS avg_qps,
           sum(if(is_last, t, 0)) / 60 AS current_tps, max(t) / 60 AS peak_tps, sum(t) / (101.5 * 86400) AS avg_tps
    FROM minutes GROUP BY platform
)
SELECT platform, requests, tokens, round(COLUMNS('ps$')::DECIMAL(30,8), 1)::DECIMAL(20,1) FROM rates
