WITH dated AS (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY local_time::DATE) AS of_day FROM {{measured_usage}})
SELECT timezone('Asia/Shanghai', date_trunc('hour', local_time)) AS hour_start, count(*) AS requests,
       sum(tokens)::BIGINT AS tokens, sum(total_cost)::DECIMAL(30,10) AS total_cost,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, sum(account_cost) AS account_cost,
       count(DISTINCT user_id) AS active_users, any_value(of_day) AS day_active_users
FROM dated GROUP BY 1
