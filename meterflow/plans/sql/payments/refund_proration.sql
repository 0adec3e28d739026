SELECT o.id AS order_id, user_id, code AS currency, abs(refund_amount - amount) <= if(digits = 3, 0.0005, 0.01) AS is_full,
       (round(if(is_full, pay_amount * coins, pay_amount * refund_amount * coins / amount)::DECIMAL(30,8)) * coin)::DECIMAL(21,3)
           AS provider_refund,
       if(order_type = 'subscription' OR u.id IS NULL, 0, greatest(least(refund_amount, balance), 0))::DECIMAL(20,8) AS clawback
FROM {{orders_in_currency}} o LEFT JOIN users u ON u.id = user_id AND u.deleted_at IS NULL
WHERE amount > 0 AND pay_amount > 0 AND refund_amount > 0
