WITH windows AS (
    SELECT *, TIMESTAMPTZ '2025-01-10 11:59:59+00' AS moment,
           if(session_window_start IS NOT NULL AND session_window_end > moment, session_window_start,
              TIMESTAMPTZ '2025-01-10 11:00:00+00') AS window_start
    FROM accounts WHERE deleted_at IS NULL
),
judged AS (
    SELECT w.id AS account_id,
           (SELECT count(*) FROM usage_logs l
            WHERE l.account_id = w.id AND created_at BETWEEN moment - to_seconds(59) AND moment) AS rpm,
           (SELECT coalesce(sum(total_cost), 0) FROM usage_logs l
            WHERE l.account_id = w.id AND created_at BETWEEN window_start AND moment)::DECIMAL(30,10) AS window_cost,
           w.*, nullif(greatest(coalesce(base_rpm, 15), 0), 0) AS base, rpm_sticky_buffer AS buffer, rpm_strategy
    FROM windows w
    LEFT JOIN (SELECT DISTINCT ON (account_id) * FROM service_settings WHERE kind = 'limits' ORDER BY id) s ON s.account_id = w.id
)
SELECT account_id, rpm, window_cost, unnest(CASE
           WHEN status <> 'active' OR NOT schedulable
                OR greatest(rate_limit_reset_at, overload_until, temp_unschedulable_until) > moment
           THEN {admission: 'closed', reason: 'unavailable'}
           WHEN auto_pause_on_expired AND expires_at <= moment THEN {admission: 'closed', reason: 'expired'}
           WHEN window_cost_limit > 0 AND window_cost >= window_cost_limit + 10
           THEN {admission: 'closed', reason: 'window_cost'}
           WHEN rpm >= base + if(buffer > 0, buffer, greatest(concurrency, base // 5, 1))
                AND rpm_strategy IS DISTINCT FROM 'sticky_exempt' THEN {admission: 'closed', reason: 'rpm'}
           WHEN window_cost_limit > 0 AND window_cost >= window_cost_limit
           THEN {admission: 'sticky_only', reason: 'window_cost'}
           WHEN rpm >= base THEN {admission: 'sticky_only', reason: 'rpm'}
           ELSE {admission: 'open', reason: NULL} END)
FROM judged
