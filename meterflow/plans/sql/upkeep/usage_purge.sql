WITH marked AS (
    SELECT *, utc_time BETWEEN '2024-12-20' AND '2025-01-05' AND billing_type = 0
              AND (request_type = 2 OR (request_type = 0 AND stream AND NOT ws_mode)) AS gone
    FROM {{measured_usage}}
)
SELECT local_time::DATE AS day, count(*) FILTER (gone) AS deleted, count(*) FILTER (NOT gone) AS requests,
       coalesce(sum(tokens) FILTER (NOT gone), 0)::BIGINT AS tokens,
       coalesce(sum(actual_cost) FILTER (NOT gone), 0)::DECIMAL(30,10) AS actual_cost,
       count(DISTINCT user_id) FILTER (NOT gone) AS active_users
FROM marked GROUP BY 1
