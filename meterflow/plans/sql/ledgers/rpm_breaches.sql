WITH limited AS (
    SELECT l.id, user_id, l.created_at, timezone('UTC', date_trunc('minute', utc_time)) AS minute_start, u.rpm_limit AS user_limit,
           coalesce([o.rpm_limit FOR o IN group_overrides IF o.group_id = l.group_id AND o.rpm_limit IS NOT NULL][1], g.rpm_limit, 0)
               AS group_limit,
           row_number() OVER (PARTITION BY user_id, group_id, minute_start ORDER BY l.created_at, l.id) AS in_group
    FROM {{measured_usage}} l JOIN users u ON u.id = user_id LEFT JOIN service_groups g ON g.id = group_id
)
SELECT id, user_id, minute_start, 'group' AS scope, in_group::INT AS position, group_limit AS rpm_limit
FROM limited WHERE group_limit > 0 AND in_group > group_limit
UNION ALL
SELECT id, user_id, minute_start, 'user', (row_number() OVER (PARTITION BY user_id, minute_start ORDER BY created_at, id))::INT AS n,
       user_limit
FROM limited WHERE NOT (group_limit > 0 AND in_group > group_limit) QUALIFY user_limit > 0 AND n > user_limit
