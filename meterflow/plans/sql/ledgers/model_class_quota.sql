WITH classed AS (
    SELECT account_id, tokens, actual_cost, timezone('America/Los_Angeles', created_at)::DATE AS day,
           if(regexp_matches(lower(model), 'flash|lite'), 'flash', 'pro') AS model_class,
           count(*) OVER (PARTITION BY account_id, model_class, date_trunc('minute', utc_time)) AS in_minute
    FROM {{measured_usage}} WHERE account_id IN (SELECT id FROM accounts WHERE platform = 'cirro')
)
SELECT account_id, day, model_class, count(*) AS requests, sum(tokens)::BIGINT AS tokens,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, 100 * count(*) / if(model_class = 'flash', 1500, 50) AS utilization,
       max(in_minute) AS peak_rpm
FROM classed GROUP BY 1, 2, 3
