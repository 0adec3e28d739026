SELECT model, count(*) AS requests, sum(l.output_tokens)::BIGINT AS output_tokens,
       round((avg(l.output_tokens::DOUBLE * 1000 / duration_ms) FILTER (l.output_tokens > 0 AND duration_ms > 0))
             ::DECIMAL(30,9), 2)::DECIMAL(20,2) AS tokens_per_second,
       round(avg(first_token_ms)::DECIMAL(30,9), 2)::DECIMAL(20,2) AS avg_first_token_ms,
       count(first_token_ms) AS with_first_token, coalesce(round(avg(duration_ms)), 0)::BIGINT AS avg_duration_ms
FROM usage_logs l GROUP BY model
