WITH RECURSIVE limits AS (
    SELECT subscription_id, user_id, unnest(['daily', 'weekly', 'monthly']) AS period, to_hours(unnest([24, 168, 720])) AS length,
           unnest([daily_limit_usd, weekly_limit_usd, monthly_limit_usd]) AS allowed
    FROM {{running_subscriptions}} JOIN service_groups ON id = group_id
),
charges AS MATERIALIZED (
    SELECT subscription_id, period, length, created_at, actual_cost,
           timezone('Asia/Shanghai', local_time::DATE::TIMESTAMP) + length AS would_end
    FROM {{measured_usage}} JOIN limits USING (subscription_id) WHERE utc_time < '2025-01-10 12:00:00'
),
windows AS (
    SELECT subscription_id, period, min(would_end) AS resets_at FROM charges GROUP BY 1, 2
    UNION ALL
    SELECT subscription_id, period, min(would_end) FROM windows JOIN charges USING (subscription_id, period)
    WHERE created_at >= resets_at GROUP BY 1, 2
),
open_windows AS (
    SELECT subscription_id, period, resets_at, sum(actual_cost) AS spent FROM windows JOIN charges USING (subscription_id, period)
    WHERE resets_at > TIMESTAMPTZ '2025-01-10 12:00:00+00' AND created_at >= resets_at - length GROUP BY 1, 2, 3
)
SELECT subscription_id, period, user_id, coalesce(spent, 0)::DECIMAL(30,10) AS used,
       greatest(allowed - used, 0)::DECIMAL(30,10) AS remaining, least(100 * used::DOUBLE / allowed, 100) AS "percent", resets_at
FROM limits LEFT JOIN open_windows USING (subscription_id, period) WHERE allowed > 0
