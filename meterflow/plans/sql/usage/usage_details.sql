SELECT l.id, l.created_at, model, actual_cost, u.email, k.name AS key_name, a.name AS account_name,
       g.name AS group_name, s.status AS subscription_status, s.expires_at AS subscription_expires_at
FROM usage_logs l
LEFT JOIN users u ON u.id = l.user_id AND u.deleted_at IS NULL
LEFT JOIN api_keys k ON k.id = l.api_key_id AND k.deleted_at IS NULL
LEFT JOIN accounts a ON a.id = l.account_id AND a.deleted_at IS NULL
LEFT JOIN service_groups g ON g.id = l.group_id AND g.deleted_at IS NULL
LEFT JOIN (SELECT unnest(subscriptions, recursive := true) FROM users) s ON s.id = l.subscription_id
