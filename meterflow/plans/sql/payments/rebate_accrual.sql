WITH offered AS (
    SELECT o.id AS order_id, i.id AS inviter_id, b.id AS invitee_id, paid_at,
           round(amount * least(greatest(coalesce(i.rebate_rate_percent, 20), 0), 100) * 0.01, 8) AS whole,
           (SELECT coalesce(sum(e.amount), 0) FROM {{affiliate_entries}} e
            WHERE owner_id = i.id AND source_user_id = b.id AND action = 'accrue') AS earlier
    FROM payment_orders o JOIN users b ON b.id = o.user_id JOIN users i ON i.id = b.inviter_id
    WHERE o.status = 'COMPLETED' AND order_type = 'balance' AND amount > 0 AND paid_at <= b.created_at + to_hours(210 * 24)
      AND coalesce(len([1 FOR a IN audit_log IF a.action IN ('AFFILIATE_REBATE_APPLIED', 'AFFILIATE_REBATE_SKIPPED')]), 0) = 0
)
SELECT order_id, inviter_id, invitee_id,
       least(whole, 100 - earlier + whole - sum(whole) OVER (PARTITION BY invitee_id ORDER BY paid_at, order_id))::DECIMAL(20,8)
           AS rebate,
       rebate < whole AS capped, paid_at + to_hours(72) AS frozen_until
FROM offered QUALIFY rebate > 0
