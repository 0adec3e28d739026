WITH accruals AS (FROM {{affiliate_entries}} WHERE action = 'accrue'),
audits AS (
    SELECT id AS order_id, user_id, a.created_at AS audited_at,
           try_cast(regexp_extract(a.detail, '"rebateAmount"\s*:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(38,20)) AS stated
    FROM (SELECT id, user_id, unnest(audit_log) AS a FROM payment_orders) WHERE a.action = 'AFFILIATE_REBATE_APPLIED'
),
matches AS (
    SELECT e.id AS ledger_id, order_id, inviter_id, user_id AS invitee_id, amount
    FROM audits JOIN users u ON u.id = user_id JOIN accruals e ON owner_id = inviter_id AND source_user_id = user_id
    WHERE source_order_id IS NULL AND abs(amount - stated) < 0.00000001
      AND e.created_at BETWEEN audited_at - to_minutes(10) AND audited_at + to_minutes(10)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND count(*) OVER (PARTITION BY e.id) = 1
)
SELECT * FROM matches WHERE NOT EXISTS (FROM accruals WHERE source_order_id = order_id)
