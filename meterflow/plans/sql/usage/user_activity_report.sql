SELECT u.id AS user_id, max(l.created_at) AS last_used_at,
       coalesce(sum(actual_cost) FILTER (utc_time >= '2024-12-11 12:00:00'), 0)::DECIMAL(30,10) AS cost_30d,
       coalesce(sum(actual_cost) FILTER (local_time >= '2025-01-10'), 0)::DECIMAL(30,10) AS cost_today,
       row_number() OVER (ORDER BY max(l.created_at) DESC NULLS LAST, u.id DESC) AS position
FROM users u LEFT JOIN {{measured_usage}} l ON l.user_id = u.id AND utc_time < '2025-01-10 12:00:00'
WHERE u.deleted_at IS NULL GROUP BY u.id
