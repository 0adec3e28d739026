-- The subscriptions that are active and not expired.
SELECT s.id AS subscription_id, user_id, s.group_id FROM (SELECT id AS user_id, unnest(subscriptions) AS s FROM users)
WHERE s.status = 'active' AND s.expires_at > TIMESTAMPTZ '2025-01-10 12:00:00+00'
