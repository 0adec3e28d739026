WITH frequent AS (
    SELECT coalesce(upstream_status_code, status_code) AS status, count(*) AS errors,
           count(*) FILTER (is_business_limited) AS limited
    FROM error_logs WHERE status_code >= 400 AND NOT is_count_tokens
    GROUP BY 1 ORDER BY errors DESC, status LIMIT 20
)
SELECT status, (row_number() OVER (ORDER BY errors DESC, status))::INT AS position,
       CASE WHEN status IN (502, 503, 504) THEN 'upstream' WHEN status BETWEEN 400 AND 499 THEN 'client'
            WHEN status = 500 THEN 'system' ELSE 'other' END AS status_class,
       errors, limited, errors - limited AS sla_errors, errors / sum(errors) OVER () AS share
FROM frequent
