WITH RECURSIVE grants AS MATERIALIZED (
    SELECT id AS order_id, user_id, subscription_group_id AS group_id, paid_at,
           least(if(subscription_days > 0, subscription_days, 30), 36500) AS days, TIMESTAMPTZ '2099-12-31 23:59:59+00' AS cap,
           row_number() OVER (PARTITION BY user_id, subscription_group_id ORDER BY paid_at, id) AS n
    FROM payment_orders
    WHERE status = 'COMPLETED' AND order_type = 'subscription' AND subscription_group_id IS NOT NULL AND paid_at IS NOT NULL
),
terms AS (
    SELECT order_id, user_id, group_id, days, false AS extended, least(paid_at + to_hours(24 * days), cap) AS expires_at, n
    FROM grants WHERE n = 1
    UNION ALL
    SELECT g.order_id, g.user_id, g.group_id, g.days, expires_at > paid_at,
           least(greatest(expires_at, paid_at) + to_hours(24 * g.days), cap), g.n
    FROM terms t JOIN grants g ON g.user_id = t.user_id AND g.group_id = t.group_id AND g.n = t.n + 1
)
SELECT * EXCLUDE (n) FROM terms
