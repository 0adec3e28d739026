SELECT api_key_id, l.id AS usage_id, created_at AS exhausted_at,
       (quota_used + sum(actual_cost) OVER (PARTITION BY api_key_id ORDER BY created_at, l.id))::DECIMAL(30,10) AS used,
       count(*) OVER later AS later_charges, coalesce(sum(actual_cost) OVER later, 0)::DECIMAL(30,10) AS later_cost
FROM usage_logs l JOIN api_keys k ON k.id = api_key_id WHERE actual_cost > 0 AND quota > 0
WINDOW later AS (PARTITION BY api_key_id ORDER BY created_at, l.id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY used - actual_cost < quota AND quota <= used
