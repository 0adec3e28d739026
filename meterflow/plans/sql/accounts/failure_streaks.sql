WITH RECURSIVE failures AS (
    SELECT id, account_id, created_at, upstream_status_code AS status,
           row_number() OVER (PARTITION BY account_id, upstream_status_code ORDER BY created_at, id) AS n
    FROM error_logs WHERE account_id IS NOT NULL AND upstream_status_code IN (500, 403)
),
refusals AS (
    SELECT id, account_id, n, created_at AS opened, 1 AS strike FROM failures WHERE status = 403 AND n = 1
    UNION ALL
    SELECT f.id, f.account_id, f.n, if(f.created_at < opened + to_minutes(180), opened, f.created_at),
           if(f.created_at < opened + to_minutes(180), strike + 1, 1)
    FROM refusals r JOIN failures f ON f.account_id = r.account_id AND f.status = 403 AND f.n = r.n + 1
),
crashes AS (
    SELECT *, (SELECT max(l.created_at) FROM usage_logs l WHERE l.account_id = f.account_id AND l.created_at <= f.created_at)
               AS since
    FROM failures f WHERE status = 500
)
SELECT id AS error_id, account_id, 500 AS status, (row_number() OVER (PARTITION BY account_id, since ORDER BY n))::INT AS strike,
       CASE strike WHEN 1 THEN 'pause_30m' WHEN 2 THEN 'pause_2h' ELSE 'disable' END AS action
FROM crashes
UNION ALL
SELECT id, account_id, 403, strike, if(strike < 3, 'pause_10m', 'disable') FROM refusals
