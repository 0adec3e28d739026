WITH flights AS (
    SELECT unnest(['account', 'user', 'group']) AS scope, unnest([account_id, user_id, group_id]) AS scope_id
    FROM {{measured_usage}}
    WHERE utc_time - to_milliseconds(duration_ms) <= '2025-01-10 12:00:00' AND utc_time > '2025-01-10 12:00:00'
),
loads AS (SELECT scope, scope_id, count(*) AS in_flight FROM flights WHERE scope_id IS NOT NULL GROUP BY 1, 2),
capacities AS (
    SELECT 'account' AS scope, id AS scope_id, concurrency AS capacity FROM accounts WHERE deleted_at IS NULL
    UNION ALL SELECT 'user', id, concurrency FROM users WHERE deleted_at IS NULL
)
SELECT scope, scope_id, coalesce(in_flight, 0) AS in_flight, capacity,
       if(capacity > 0, 100 * coalesce(in_flight, 0) / capacity, NULL) AS load_percent
FROM loads FULL JOIN capacities USING (scope, scope_id)
