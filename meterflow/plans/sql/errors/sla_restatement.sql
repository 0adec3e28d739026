WITH new AS (
    SELECT timezone('UTC', x.created_at)::DATE AS day, i.*, error_owner = 'provider' AND NOT is_business_limited AS supplier,
           unnest(['all', coalesce(nullif(g.platform, ''), CASE
               WHEN request_path ILIKE '/dunlin/%' THEN 'dunlin' WHEN request_path ILIKE '/v1beta/%' THEN 'cirro'
               WHEN request_path ILIKE '%/responses%' OR request_path ILIKE '%/images/%' THEN 'borea' ELSE 'unknown' END)]) AS platform
    FROM {{error_log_ingest}} i JOIN exchanges x USING (id) LEFT JOIN service_groups g ON g.id = x.group_id
),
both_logs AS (
    SELECT day, platform, 1 AS ingested, 0 AS successes, 1 AS errors, is_business_limited::INT AS limited, 1 - limited AS sla_errors,
           (supplier AND status_code = 429)::INT AS upstream_429, (supplier AND status_code = 529)::INT AS upstream_529,
           supplier::INT - upstream_429 - upstream_529 AS upstream_other, NULL AS sla
    FROM new
    UNION ALL
    SELECT day, platform, 0, successes, errors, limited, sla_errors, upstream_429, upstream_529, upstream_other, sla FROM {{ops_overview}}
)
SELECT * EXCLUDE (old), round(coalesce(successes / nullif(successes + sla_errors, 0), 0)::DECIMAL(30,12), 4) AS sla, old AS previous_sla
FROM (SELECT day, platform, sum(COLUMNS(* EXCLUDE (day, platform, sla)))::BIGINT, max(sla) AS old FROM both_logs GROUP BY 1, 2)
