WITH past AS (FROM usage_logs WHERE created_at < TIMESTAMPTZ '2025-01-10 12:00:00+00'),
subscribed AS (
    SELECT r.user_id, group_id, coalesce(min(remaining), -1) AS room
    FROM {{running_subscriptions}} r LEFT JOIN {{subscription_progress}} USING (subscription_id) GROUP BY 1, 2
),
measured AS (
    SELECT k.id AS api_key_id, u.status AS user_status, k.status, k.expires_at, room,
           CASE WHEN quota > 0 THEN 'quota' WHEN subscription_type = 'subscription' THEN 'subscription' ELSE 'wallet' END AS basis,
           greatest(quota - quota_used - (SELECT coalesce(sum(actual_cost), 0) FROM past WHERE past.api_key_id = k.id), 0) AS of_quota,
           balance - (SELECT coalesce(sum(actual_cost), 0) FROM past WHERE past.user_id = u.id AND billing_type = 0) AS of_wallet
    FROM api_keys k JOIN users u ON u.id = k.user_id LEFT JOIN service_groups g ON g.id = k.group_id
    LEFT JOIN subscribed s ON s.user_id = k.user_id AND s.group_id = k.group_id
    WHERE k.deleted_at IS NULL AND u.deleted_at IS NULL
)
SELECT api_key_id, basis,
       CASE basis WHEN 'quota' THEN of_quota WHEN 'wallet' THEN of_wallet ELSE coalesce(room, 0) END::DECIMAL(30,10) AS remaining,
       CASE WHEN user_status <> 'active' THEN 'user_inactive'
            WHEN status <> 'active' OR expires_at <= TIMESTAMPTZ '2025-01-10 12:00:00+00' THEN 'key_inactive'
            WHEN basis = 'subscription' AND room IS NULL THEN 'no_subscription'
            WHEN remaining <= 0 AND NOT (basis = 'subscription' AND room = -1) THEN 'spent' ELSE 'ok' END AS verdict
FROM measured
