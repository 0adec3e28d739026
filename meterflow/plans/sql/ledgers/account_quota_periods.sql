WITH RECURSIVE quotas AS (
    SELECT id AS account_id, quota_reset_mode IS NOT DISTINCT FROM 'fixed' AS fixed,
           to_hours(if(quota_reset_hour BETWEEN 0 AND 23, quota_reset_hour, 0)) AS reset_time,
           if(quota_reset_timezone IN (SELECT name FROM pg_timezone_names()), quota_reset_timezone, 'UTC') AS clock,
           unnest(['daily', 'weekly']) AS period, unnest(['day', 'week']) AS unit, to_hours(unnest([24, 168])) AS length,
           unnest([quota_daily_limit, quota_weekly_limit]) AS allowed
    FROM accounts WHERE type = 'apikey'
),
charges AS MATERIALIZED (
    SELECT q.*, created_at, account_cost, date_trunc(unit, timezone(clock, created_at))::TIMESTAMP + reset_time AS local_reset
    FROM {{measured_usage}} JOIN quotas q USING (account_id) WHERE account_cost > 0 AND allowed > 0
),
rolling AS (
    SELECT account_id, period, min(created_at) AS period_start FROM charges WHERE NOT fixed GROUP BY 1, 2
    UNION ALL
    SELECT account_id, period, min(created_at) FROM rolling JOIN charges USING (account_id, period)
    WHERE created_at >= period_start + length GROUP BY 1, 2
),
placed AS (
    SELECT charges.*, period_start FROM charges JOIN rolling USING (account_id, period)
    WHERE created_at >= period_start AND created_at < period_start + length
    UNION ALL
    SELECT *, timezone(clock, if(timezone(clock, local_reset) <= created_at, local_reset, local_reset - length))
    FROM charges WHERE fixed
)
SELECT account_id, period, period_start, count(*) AS charges, sum(account_cost) AS spent,
       min(created_at) FILTER (so_far >= allowed) AS reached_at
FROM (SELECT *, sum(account_cost) OVER (PARTITION BY account_id, period, period_start ORDER BY created_at) AS so_far FROM placed)
GROUP BY 1, 2, 3
