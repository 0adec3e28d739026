WITH movements(user_id, kind, moved_at, amount) AS (
    SELECT user_id, 'top-up', paid_at, amount FROM payment_orders
    WHERE order_type = 'balance' AND status IN ('COMPLETED', 'REFUND_REQUESTED', 'PARTIALLY_REFUNDED', 'REFUNDED')
    UNION ALL
    SELECT user_id, 'refund', paid_at, -refund_amount FROM payment_orders
    WHERE order_type = 'balance' AND status IN ('PARTIALLY_REFUNDED', 'REFUNDED')
    UNION ALL
    SELECT id, 'code', r.used_at, r.value FROM (SELECT id, unnest(redemptions) AS r FROM users)
    WHERE r.type IN ('balance', 'admin_balance', 'promo')
    UNION ALL SELECT owner_id, 'rebate', created_at, amount FROM {{affiliate_entries}} WHERE action = 'transfer'
    UNION ALL
    SELECT user_id, 'charge', created_at, -actual_cost FROM usage_logs JOIN {{wallet_settlement}} USING (id) WHERE payer = 'wallet'
),
months AS (
    SELECT user_id, date_trunc('month', timezone('Asia/Shanghai', moved_at))::DATE AS month, sum(amount) AS net,
           coalesce(sum(amount) FILTER (kind = 'top-up'), 0) AS topped_up, coalesce(sum(-amount) FILTER (kind = 'refund'), 0) AS refunded,
           coalesce(sum(amount) FILTER (kind = 'code'), 0) AS redeemed, coalesce(sum(amount) FILTER (kind = 'rebate'), 0) AS rebates,
           coalesce(sum(-amount) FILTER (kind = 'charge'), 0) AS charged
    FROM movements WHERE moved_at IS NOT NULL AND amount <> 0 GROUP BY 1, 2
)
SELECT user_id, month, balance + sum(net) OVER (PARTITION BY user_id ORDER BY month) - net AS opening,
       topped_up, refunded, redeemed, rebates, charged, opening + net AS closing
FROM months JOIN users ON id = user_id
