WITH owned AS (SELECT user_id, count(*) AS all_keys, count(*) FILTER (status = 'active') AS live FROM {{legacy_keys_import}} GROUP BY 1),
used AS (
    SELECT user_id, count(*) AS calls, sum(input_tokens::BIGINT + output_tokens)::BIGINT AS size, sum(cost) AS cost,
           avg(coalesce(duration_ms, 0)) AS duration, max(created_at) AS last_used_at
    FROM {{legacy_usage_import}} GROUP BY 1
),
credited AS (
    SELECT user_id, sum(amount) FILTER (status = 'COMPLETED') AS paid, sum(amount) FILTER (status = 'used') AS codes
    FROM {{legacy_credits_import}} GROUP BY 1
)
SELECT user_id, email, balance, coalesce(all_keys, 0) AS total_keys, coalesce(live, 0) AS active_keys,
       coalesce(calls, 0) AS requests, coalesce(size, 0) AS tokens, coalesce(cost, 0) AS actual_cost,
       coalesce(duration, 0) AS avg_duration_ms, last_used_at, coalesce(paid, 0) AS topped_up, coalesce(codes, 0) AS redeemed
FROM (SELECT id AS user_id, email, balance FROM {{legacy_users_import}})
LEFT JOIN owned USING (user_id) LEFT JOIN used USING (user_id) LEFT JOIN credited USING (user_id)
