WITH matches AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, count(*) OVER () AS total
    FROM usage_logs
    WHERE created_at >= TIMESTAMPTZ '2024-12-11 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-10 00:00:00+00'
      AND model = 'aster-sage-4' AND billing_type = 0
      AND (request_type = 2 OR (request_type = 0 AND stream AND NOT ws_mode))
)
SELECT m.id, position, total, m.created_at, actual_cost,
       u.email, k.name AS key_name, a.name AS account_name, g.name AS group_name
FROM matches m
LEFT JOIN users u ON u.id = m.user_id AND u.deleted_at IS NULL
LEFT JOIN api_keys k ON k.id = m.api_key_id AND k.deleted_at IS NULL
LEFT JOIN accounts a ON a.id = m.account_id AND a.deleted_at IS NULL
LEFT JOIN service_groups g ON g.id = m.group_id AND g.deleted_at IS NULL
WHERE position BETWEEN 21 AND 40
