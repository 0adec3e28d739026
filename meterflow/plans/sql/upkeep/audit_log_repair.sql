SELECT id AS order_id, n::INT AS position, e.action, e.created_at
FROM (SELECT id, unnest(audit_log) AS e, generate_subscripts(audit_log, 1) AS n FROM payment_orders)
WHERE e.action IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, e.action ORDER BY n) > 1
