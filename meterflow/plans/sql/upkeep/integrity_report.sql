WITH audited AS (
    SELECT *, coalesce([e.action FOR e IN audit_log IF e.action IS NOT NULL], []) AS actions FROM payment_orders
),
examined AS (
    SELECT 'usage_user' AS check_name, id, user_id NOT IN (SELECT id FROM users) AS failed FROM usage_logs
    UNION ALL SELECT 'usage_key', id, api_key_id NOT IN (SELECT id FROM api_keys) FROM usage_logs
    UNION ALL SELECT 'usage_account', id, account_id NOT IN (SELECT id FROM accounts) FROM usage_logs
    UNION ALL SELECT 'usage_key_owner', l.id, l.user_id <> k.user_id FROM usage_logs l JOIN api_keys k ON k.id = api_key_id
    UNION ALL SELECT 'error_user', id, user_id NOT IN (SELECT id FROM users) FROM error_logs WHERE user_id IS NOT NULL
    UNION ALL SELECT 'allowed_group', id, granted NOT IN (SELECT id FROM service_groups)
              FROM (SELECT id, unnest(allowed_group_ids) AS granted FROM users) WHERE granted IS NOT NULL
    UNION ALL SELECT 'trade_number', id, count(*) OVER (PARTITION BY out_trade_no) > 1
              FROM payment_orders WHERE out_trade_no <> ''
    UNION ALL SELECT 'audit_repeat', id, len(actions) > list_unique(actions) FROM audited
    UNION ALL SELECT 'rebate_audit', id, NOT list_has_any(actions, ['AFFILIATE_REBATE_APPLIED', 'AFFILIATE_REBATE_SKIPPED'])
              FROM audited WHERE status = 'COMPLETED' AND order_type = 'balance'
),
checks AS (
    SELECT unnest(['usage_user', 'usage_key', 'usage_account', 'usage_key_owner', 'error_user', 'allowed_group',
                   'trade_number', 'audit_repeat', 'rebate_audit']) AS check_name
)
SELECT check_name, count(id) AS checked, count(id) FILTER (failed) AS violations, min(id) FILTER (failed) AS first_id
FROM checks LEFT JOIN examined USING (check_name) GROUP BY check_name
