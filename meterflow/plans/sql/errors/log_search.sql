WITH hits AS (
    SELECT 'error' AS source, id, created_at, error_phase AS label, user_id FROM error_logs
    WHERE status_code >= 400 AND NOT is_business_limited AND NOT resolved
      AND (request_id ILIKE '%timeout%' OR client_request_id ILIKE '%timeout%' OR error_message ILIKE '%timeout%')
    UNION ALL
    SELECT 'server', line_id, created_at, component, user_id FROM {{kept_server_lines}}
    WHERE message ILIKE '%timeout%' OR request_id ILIKE '%timeout%'
)
SELECT hits.*, email FROM hits LEFT JOIN users ON users.id = user_id
