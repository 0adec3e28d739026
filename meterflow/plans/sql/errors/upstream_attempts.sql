WITH listed AS (
    SELECT id AS error_id, len(upstream_errors) AS attempts, unnest(upstream_errors) AS e,
           generate_subscripts(upstream_errors, 1)::INT AS position
    FROM error_logs
),
cleaned AS (
    SELECT error_id, position, greatest(e.at_unix_ms, 0) AS at_unix_ms, greatest(e.account_id, 0) AS account_id,
           greatest(e.upstream_status_code, 0) AS upstream_status_code, coalesce(trim(e.kind, ' '), '') AS k,
           coalesce(trim(e.message, ' '), '') AS m, coalesce(trim(e.detail, ' '), '') AS d
    FROM listed WHERE position > attempts - 32
)
SELECT error_id, position, (row_number() OVER (PARTITION BY error_id ORDER BY position DESC))::INT AS recency,
       at_unix_ms, account_id, a.name AS account_name, upstream_status_code,
       if(strlen(k) <= 64, k, left(k, len([n FOR n IN range(1, 65) IF strlen(left(k, n)) <= 64]))) AS kind,
       if(strlen(m) <= 2048, m, left(m, len([n FOR n IN range(1, 2049) IF strlen(left(m, n)) <= 2048]))) AS message
FROM cleaned LEFT JOIN accounts a ON a.id = account_id
WHERE upstream_status_code > 0 OR m <> '' OR d <> ''
