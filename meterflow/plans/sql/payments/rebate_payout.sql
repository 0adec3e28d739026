WITH new AS (
    SELECT inviter_id AS user_id, count(*) AS rebates, sum(rebate) AS amount, list(invitee_id) AS invitee_ids,
           sum(rebate) FILTER (frozen_until > TIMESTAMPTZ '2025-01-10 12:00:00+00') AS held
    FROM {{rebate_accrual}} GROUP BY 1
)
SELECT user_id, coalesce(rebates, 0) AS new_rebates, coalesce(amount, 0) AS accrued,
       if(deleted_at IS NULL, greatest(old.available + accrued - coalesce(held, 0), 0), 0) AS paid_out,
       list_unique(list_concat([e.source_user_id FOR e IN affiliate_ledger IF e.action = 'accrue'], invitee_ids, []))::BIGINT
           AS rebated_invitees,
       old.earned + accrued AS earned, old.frozen + coalesce(held, 0) AS frozen, old.transferred + paid_out AS transferred,
       old.available + accrued - coalesce(held, 0) - paid_out AS available,
       users.balance + paid_out AS balance, users.total_recharged + paid_out AS total_recharged
FROM {{affiliate_overview}} old JOIN users ON id = user_id LEFT JOIN new USING (user_id)
