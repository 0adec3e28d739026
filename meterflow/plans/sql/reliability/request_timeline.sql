WITH requests AS (
    SELECT 'success' AS kind, l.id, created_at, request_id, user_id,
           coalesce(nullif(g.platform, ''), nullif(a.platform, ''), 'unknown') AS platform,
           model, duration_ms, NULL::INT AS status_code, NULL::VARCHAR AS error_phase
    FROM usage_logs l LEFT JOIN service_groups g ON g.id = l.group_id LEFT JOIN accounts a ON a.id = l.account_id
    UNION ALL
    SELECT 'error', id, created_at, request_id, user_id, coalesce(nullif(platform, ''), 'unknown'),
           model, duration_ms, status_code, error_phase
    FROM error_logs WHERE status_code >= 400
)
SELECT kind, id, row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, created_at DESC, kind, id DESC) AS position,
       * EXCLUDE (kind, id)
FROM requests
