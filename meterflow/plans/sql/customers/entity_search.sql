SELECT 'user' AS kind, id, email AS name, username AS detail, status, NULL::VARCHAR AS platform, id AS user_id
FROM users WHERE deleted_at IS NULL
UNION ALL SELECT 'key', id, name, NULL, status, NULL, user_id FROM api_keys WHERE deleted_at IS NULL
UNION ALL SELECT 'account', id, name, type, status, platform, NULL FROM accounts WHERE deleted_at IS NULL
UNION ALL SELECT 'group', id, name, subscription_type, status, platform, NULL FROM service_groups WHERE deleted_at IS NULL
UNION ALL SELECT 'order', id, out_trade_no, payment_type, status, NULL, user_id FROM payment_orders
UNION ALL
SELECT 'subscription', s.id, email, username,
       if(s.status = 'active' AND s.expires_at <= TIMESTAMPTZ '2025-01-10 12:00:00+00', 'expired', s.status), NULL, id
FROM (SELECT id, email, username, unnest(subscriptions) AS s FROM users WHERE deleted_at IS NULL) WHERE s.id IS NOT NULL
UNION ALL
SELECT 'code', generate_subscripts(own, 1), unnest(own).code, unnest(own).type, 'used', NULL, id
FROM (SELECT id, [r FOR r IN redemptions IF r IS NOT NULL] AS own FROM users WHERE deleted_at IS NULL)
UNION ALL
SELECT 'override', generate_subscripts(own, 1), email, unnest(own).rate_multiplier::VARCHAR, 'active', NULL, id
FROM (SELECT id, email, [o FOR o IN group_overrides IF o IS NOT NULL] AS own FROM users WHERE deleted_at IS NULL)
