SELECT u.id AS user_id, g.id AS group_id,
       CASE WHEN subscription_type = 'subscription' THEN 'subscription' WHEN is_exclusive THEN 'grant' ELSE 'open' END AS reason,
       (SELECT count(*) FROM api_keys k WHERE k.user_id = u.id AND k.group_id = g.id AND k.deleted_at IS NULL) AS key_count
FROM users u JOIN service_groups g ON g.status = 'active' AND g.deleted_at IS NULL AND u.deleted_at IS NULL
WHERE CASE WHEN subscription_type = 'subscription'
           THEN EXISTS (FROM {{running_subscriptions}} r WHERE r.user_id = u.id AND r.group_id = g.id)
           WHEN is_exclusive THEN list_contains(allowed_group_ids, g.id) ELSE true END
