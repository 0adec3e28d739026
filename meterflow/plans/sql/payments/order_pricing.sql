SELECT id AS order_id, code AS currency,
       if(fee_rate > 0, sign(amount) * ceil(abs(amount) * fee_rate * 0.01 * coins) * coin, 0)::DECIMAL(21,3) AS fee,
       (round((amount + fee) * coins) * coin)::DECIMAL(21,3) AS due,
       (due * if(code IN ('ISK', 'UGX'), 100, coins))::BIGINT AS due_minor, (pay_amount - round(due, 2))::DECIMAL(20,2) AS difference,
       if(order_type = 'balance', amount, NULL) AS credit
FROM {{orders_in_currency}}
