WITH flights AS (
    SELECT created_at - to_milliseconds(duration_ms) AS started, created_at AS ended,
           unnest(['account', 'user', 'group']) AS scope, unnest([account_id, user_id, group_id]) AS scope_id
    FROM usage_logs WHERE duration_ms > 0
),
levels AS (
    SELECT scope, scope_id, moment, sum(step) OVER (PARTITION BY scope, scope_id ORDER BY moment) AS level
    FROM (SELECT *, unnest([started, ended]) AS moment, unnest([1, -1]) AS step FROM flights WHERE scope_id IS NOT NULL)
),
peaks AS (
    SELECT scope, scope_id, max(level)::BIGINT AS peak, first(moment ORDER BY level DESC, moment) AS peak_at
    FROM levels GROUP BY 1, 2
)
SELECT peaks.*, CASE scope WHEN 'account' THEN a.concurrency WHEN 'user' THEN u.concurrency END AS capacity,
       if(capacity > 0, 100 * peak / capacity, NULL) AS load_percent
FROM peaks LEFT JOIN accounts a ON a.id = scope_id LEFT JOIN users u ON u.id = scope_id
