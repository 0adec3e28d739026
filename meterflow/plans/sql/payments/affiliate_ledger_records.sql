SELECT e.id AS ledger_id, action, e.amount, e.created_at, owner_id AS inviter_id, i.email AS inviter_email,
       source_user_id AS invitee_id, b.email AS invitee_email, source_order_id AS order_id, out_trade_no,
       o.amount AS order_amount, o.status AS order_status
FROM {{affiliate_entries}} e JOIN users i ON i.id = owner_id LEFT JOIN users b ON b.id = source_user_id
LEFT JOIN payment_orders o ON o.id = source_order_id
WHERE action IN ('accrue', 'transfer')
