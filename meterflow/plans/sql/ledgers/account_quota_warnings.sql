WITH limited AS (
    SELECT a.id AS account_id, unnest(['daily', 'weekly', 'total']) AS period,
           unnest([quota_daily_limit, quota_weekly_limit, quota_total_limit]) AS allowed,
           quota_notify_threshold AS rest, quota_notify_threshold_type AS unit
    FROM accounts a
    LEFT JOIN (SELECT DISTINCT ON (account_id) * FROM service_settings WHERE kind = 'limits' ORDER BY id) s ON s.account_id = a.id
    WHERE a.type = 'apikey' AND a.deleted_at IS NULL
),
thresholds AS (
    SELECT account_id, period, 'exhausted' AS kind, allowed::DECIMAL(30,10) AS threshold FROM limited
    UNION ALL
    SELECT account_id, period, 'warning', round(allowed - if(unit = 'percentage', allowed * rest * 0.01, rest), 10)::DECIMAL(30,10)
    FROM limited WHERE rest > 0 AND allowed > 0
),
charges AS (SELECT account_id, id, created_at, account_cost FROM {{measured_usage}} WHERE account_cost > 0),
periods AS (
    SELECT account_id, period, period_start, lead(period_start) OVER (PARTITION BY account_id, period ORDER BY period_start) AS until
    FROM {{account_quota_periods}}
    UNION ALL SELECT account_id, 'total', min(created_at), NULL FROM charges GROUP BY 1
),
running AS (
    SELECT *, sum(account_cost) OVER (PARTITION BY account_id, period, period_start ORDER BY created_at, id) AS spent
    FROM charges JOIN periods USING (account_id) WHERE created_at >= period_start AND (until IS NULL OR created_at < until)
)
SELECT account_id, period, period_start, kind, id AS usage_id, created_at AS crossed_at, threshold, spent
FROM running JOIN thresholds USING (account_id, period) WHERE spent - account_cost < threshold AND threshold <= spent
