SELECT timezone('UTC', date_trunc('minute', utc_time)) AS minute_start,
       sum(successes)::BIGINT AS successes, sum(tokens)::BIGINT AS tokens,
       round(quantile_cont(duration_ms, 0.5)::DECIMAL(20,2))::INT AS duration_p50,
       round(quantile_cont(duration_ms, 0.99)::DECIMAL(20,2))::INT AS duration_p99,
       round(quantile_cont(first_token_ms, 0.99)::DECIMAL(20,2))::INT AS first_token_p99,
       sum(COLUMNS('^(.*errors|limited|upstream_.*|failovers)$'))::BIGINT
FROM {{logged_traffic}} GROUP BY 1
