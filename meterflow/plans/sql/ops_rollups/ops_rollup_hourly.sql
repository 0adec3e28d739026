WITH exact AS (
    SELECT timezone('UTC', date_trunc('hour', utc_time)) AS hour_start, level, platform, group_id,
           sum(COLUMNS('^(successes|tokens|.*errors|limited|upstream_.*)$'))::BIGINT,
           [round_even(round(p, 2), 0)::INT FOR p IN quantile_cont(duration_ms, [0.5, 0.9, 0.95, 0.99])] AS d,
           [round_even(round(p, 2), 0)::INT FOR p IN quantile_cont(first_token_ms, [0.5, 0.99])] AS f,
           avg(duration_ms) AS mean, max(duration_ms) AS longest
    FROM {{scoped_traffic}} GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (d, f, mean, longest), d[1] AS duration_p50, d[2] AS duration_p90, d[3] AS duration_p95, d[4] AS duration_p99,
       mean AS duration_avg, longest AS duration_max, f[1] AS first_token_p50, f[2] AS first_token_p99
FROM exact
