SELECT timezone('UTC', hour_start)::DATE AS day, level, platform, group_id,
       sum(COLUMNS('^(successes|tokens|.*errors|limited|upstream_.*)$'))::BIGINT,
       round_even(weighted_avg(h.duration_p50, h.successes), 0)::INT AS duration_p50,
       round_even(weighted_avg(h.duration_p90, h.successes), 0)::INT AS duration_p90,
       max(duration_p95) AS duration_p95, max(duration_p99) AS duration_p99,
       weighted_avg(h.duration_avg, h.successes) AS duration_avg, max(duration_max) AS duration_max,
       round_even(weighted_avg(h.first_token_p50, h.successes), 0)::INT AS first_token_p50,
       max(first_token_p99) AS first_token_p99
FROM {{ops_rollup_hourly}} h GROUP BY 1, 2, 3, 4
