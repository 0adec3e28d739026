SELECT 'low_balance' AS kind, user_id AS subject_id, l.id AS usage_id, l.created_at AS crossed_at,
       if(balance_notify_threshold_type = 'percentage' AND total_recharged > 0,
          round(balance_notify_threshold * total_recharged * 0.01, 10), balance_notify_threshold)::DECIMAL(30,10) AS threshold,
       (balance - sum(actual_cost) OVER (PARTITION BY user_id ORDER BY l.id))::DECIMAL(30,10) AS value_after
FROM usage_logs l JOIN users u ON u.id = user_id WHERE actual_cost > 0 AND billing_type = 0
QUALIFY threshold > 0 AND value_after + actual_cost >= threshold AND threshold > value_after
UNION ALL
SELECT 'quota_exhausted', api_key_id, l.id, created_at, quota,
       (quota_used + sum(actual_cost) OVER (PARTITION BY api_key_id ORDER BY l.id))::DECIMAL(30,10) AS used
FROM usage_logs l JOIN api_keys k ON k.id = api_key_id WHERE actual_cost > 0 AND quota > 0
QUALIFY used - actual_cost < quota AND quota <= used
