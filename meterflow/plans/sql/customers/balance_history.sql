WITH entries AS (
    SELECT id, 0 AS source, n, r.type, r.value, r.used_at AS happened_at
    FROM (SELECT id, unnest(redemptions) AS r, generate_subscripts(redemptions, 1) AS n FROM users) WHERE r.type <> 'promo'
    UNION ALL
    SELECT id, 1, n, 'affiliate_balance', e.amount, e.created_at
    FROM (SELECT id, unnest(affiliate_ledger) AS e, generate_subscripts(affiliate_ledger, 1) AS n FROM users)
    WHERE e.action = 'transfer'
)
SELECT id AS user_id, (row_number() OVER (PARTITION BY id ORDER BY happened_at DESC NULLS LAST, source, n))::INT AS position,
       type, value, happened_at,
       (sum(if(value > 0 AND type IN ('balance', 'admin_balance'), value, 0)) OVER (PARTITION BY id))::DECIMAL(30,8) AS recharged
FROM entries
