WITH accruals AS (FROM {{affiliate_entries}} WHERE action = 'accrue'),
invited AS (
    SELECT id AS invitee_id, inviter_id, trim(email, ' ') AS address,
           regexp_extract(address, '(?s)^([^@]+)@(.+)$', ['local', 'domain']) AS part
    FROM users WHERE inviter_id IN (SELECT id FROM users)
)
SELECT invitee_id, inviter_id,
       CASE WHEN address = '' THEN '' WHEN part.domain = '' THEN '***'
            ELSE part.local[1] || '***@' || part.domain[1] || '***' || regexp_extract(part.domain[2:], '\.[^.]+$') END AS masked_email,
       (SELECT count(*) FROM accruals WHERE owner_id = inviter_id AND source_user_id = invitee_id) AS rebates,
       (SELECT coalesce(sum(amount), 0) FROM accruals WHERE owner_id = inviter_id AND source_user_id = invitee_id)::DECIMAL(30,8)
           AS rebate_total,
       (SELECT coalesce(sum(amount), 0) FROM payment_orders WHERE id IN (
            SELECT source_order_id FROM accruals WHERE owner_id = inviter_id AND source_user_id = invitee_id))::DECIMAL(30,2)
           AS linked_amount
FROM invited
