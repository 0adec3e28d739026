WITH bucketed AS (SELECT *, unnest(['hour', 'day']) AS grain FROM {{measured_usage}})
SELECT grain, timezone('Asia/Shanghai', date_trunc(grain, local_time)::TIMESTAMP) AS bucket_start, count(*) AS requests,
       sum(COLUMNS('_tokens$'))::BIGINT, sum(total_cost)::DECIMAL(30,10) AS total_cost,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, sum(account_cost) AS account_cost,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms, count(DISTINCT user_id) AS active_users
FROM bucketed GROUP BY 1, 2
