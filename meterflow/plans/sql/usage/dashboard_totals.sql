WITH past AS (
    SELECT *, local_time >= '2025-01-10' AS today, utc_time >= '2025-01-10 11:54:30' AS recent
    FROM {{measured_usage}} WHERE utc_time < '2025-01-10 11:59:30'
),
live_accounts AS (SELECT *, TIMESTAMPTZ '2025-01-10 11:59:30+00' AS moment FROM accounts WHERE deleted_at IS NULL)
SELECT count(*) AS requests, coalesce(sum(p.tokens), 0)::BIGINT AS tokens,
       coalesce(sum(p.actual_cost), 0)::DECIMAL(30,10) AS actual_cost,
       count(*) FILTER (today) AS today_requests, coalesce(sum(p.tokens) FILTER (today), 0)::BIGINT AS today_tokens,
       coalesce(sum(p.actual_cost) FILTER (today), 0)::DECIMAL(30,10) AS today_actual_cost,
       count(DISTINCT user_id) FILTER (today) AS today_users,
       count(DISTINCT user_id) FILTER (utc_time >= '2025-01-10 11:00:00') AS hour_users,
       count(*) FILTER (recent) // 5 AS rpm,
       floor(coalesce(sum(input_tokens::BIGINT + output_tokens) FILTER (recent), 0) / 5)::BIGINT AS tpm,
       (SELECT count(*) FROM users WHERE deleted_at IS NULL) AS total_users,
       (SELECT count(*) FROM users WHERE deleted_at IS NULL AND created_at >= TIMESTAMPTZ '2025-01-09 16:00:00+00')
           AS new_users,
       (SELECT count(*) FROM api_keys WHERE deleted_at IS NULL) AS total_keys,
       (SELECT count(*) FROM api_keys WHERE deleted_at IS NULL AND status = 'active') AS active_keys,
       (SELECT count(*) FROM live_accounts WHERE status = 'active' AND schedulable) AS normal_accounts,
       (SELECT count(*) FROM live_accounts WHERE status = 'error') AS error_accounts,
       (SELECT count(*) FROM live_accounts WHERE rate_limit_reset_at > moment) AS limited_accounts,
       (SELECT count(*) FROM live_accounts WHERE overload_until > moment) AS overloaded_accounts
FROM past p
