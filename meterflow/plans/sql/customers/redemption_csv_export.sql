WITH cells AS (
    SELECT id AS user_id, n::INT AS position, email, r.code, r.type, round(r.value, 2)::DECIMAL(20,2) AS value,
           coalesce(strftime(timezone('UTC', r.used_at), '%Y-%m-%dT%H:%M:%S.%fZ'), '') AS used_at
    FROM (SELECT id, email, unnest(redemptions) AS r, generate_subscripts(redemptions, 1) AS n FROM users)
)
SELECT user_id, position, regexp_replace(coalesce(COLUMNS('email|code|type'), ''), '^([-=+@\t\r])', '''\1'), value, used_at FROM cells
