WITH paid AS (
    SELECT *, timezone('Asia/Shanghai', paid_at)::DATE AS day FROM payment_orders
    WHERE status IN ('COMPLETED', 'PAID', 'RECHARGING')
      AND paid_at >= TIMESTAMPTZ '2024-12-11 12:00:00+00' AND paid_at < TIMESTAMPTZ '2025-01-10 12:00:00+00'
),
sections (section, label, orders, total) AS (
    SELECT 'total', '', count(*), sum(pay_amount) FROM paid
    UNION ALL SELECT 'today', '', count(*), sum(pay_amount) FROM paid WHERE day = '2025-01-10'
    UNION ALL SELECT 'pending', '', count(*), sum(pay_amount) FROM payment_orders WHERE status = 'PENDING'
    UNION ALL SELECT 'day', day::VARCHAR, count(id), sum(pay_amount)
              FROM (SELECT DATE '2025-01-10' - range::INT AS day FROM range(30)) LEFT JOIN paid USING (day) GROUP BY day
    UNION ALL SELECT 'method', payment_type, count(*), sum(pay_amount) FROM paid GROUP BY payment_type
    UNION ALL (SELECT 'payer', user_id::VARCHAR, count(*), sum(pay_amount) FROM paid GROUP BY user_id
               ORDER BY sum(pay_amount) DESC, user_id LIMIT 10)
)
SELECT section, label, orders, coalesce(total, 0)::DECIMAL(30,2) AS amount,
       if(orders = 0, 0, round((total / orders)::DECIMAL(30,8), 2))::DECIMAL(20,2) AS average
FROM sections
