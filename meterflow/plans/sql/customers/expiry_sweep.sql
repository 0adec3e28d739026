WITH expirable AS (
    SELECT 'subscription' AS kind, s.id, user_id, s.expires_at, 'expired' AS new_state
    FROM (SELECT id AS user_id, unnest(subscriptions) AS s FROM users) WHERE s.status = 'active'
    UNION ALL SELECT 'order', id, user_id, expires_at, 'EXPIRED' FROM payment_orders WHERE status = 'PENDING'
    UNION ALL SELECT 'account', id, NULL, expires_at, 'paused' FROM accounts
              WHERE deleted_at IS NULL AND schedulable AND auto_pause_on_expired
)
SELECT * FROM expirable WHERE expires_at <= TIMESTAMPTZ '2025-01-10 12:00:00+00'
