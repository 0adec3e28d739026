WITH cancellations AS (
    SELECT user_id, timezone('UTC', e.created_at) AS moment,
           count(*) OVER (PARTITION BY user_id ORDER BY moment RANGE INTERVAL 24 HOURS PRECEDING) AS recent
    FROM (SELECT user_id, unnest(audit_log) AS e FROM payment_orders)
    WHERE e.action = 'ORDER_CANCELLED' AND e.operator = 'user:' || user_id AND e.created_at IS NOT NULL
)
SELECT 'provider' AS scope, provider_instance_id AS subject, timezone('Asia/Shanghai', created_at)::DATE AS day,
       count(*) AS uses, sum(pay_amount)::DECIMAL(30,2) AS volume
FROM payment_orders WHERE provider_instance_id IS NOT NULL AND status IN ('PENDING', 'PAID', 'COMPLETED', 'RECHARGING')
GROUP BY ALL
UNION ALL
SELECT 'user', user_id::VARCHAR, timezone('UTC', paid_at)::DATE, count(*),
       sum(if(order_type = 'balance', pay_amount, amount))::DECIMAL(30,2)
FROM payment_orders WHERE paid_at IS NOT NULL AND status IN ('PAID', 'COMPLETED', 'RECHARGING') GROUP BY ALL
UNION ALL
SELECT 'cancel', user_id::VARCHAR, moment::DATE, max(recent), NULL FROM cancellations GROUP BY ALL
