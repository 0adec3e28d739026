-- Both request logs as rows of counters. `group_platform` is null for usage outside an existing group.
WITH failures AS (
    SELECT *, coalesce(status_code >= 400, false) AS failed,
           if(error_owner = 'provider' AND NOT is_business_limited, coalesce(upstream_status_code, status_code, 0), NULL)
               AS fault
    FROM error_logs
)
SELECT l.id, utc_time, l.group_id, coalesce(nullif(g.platform, ''), nullif(a.platform, ''), 'unknown') AS platform,
       g.platform AS group_platform, false AS is_count_tokens, duration_ms, first_token_ms, 1 AS successes, tokens,
       0 AS errors, 0 AS limited, 0 AS sla_errors, 0 AS upstream_429, 0 AS upstream_529, 0 AS upstream_other, 0 AS failovers
FROM {{measured_usage}} l LEFT JOIN service_groups g ON g.id = l.group_id LEFT JOIN accounts a ON a.id = l.account_id
UNION ALL
SELECT id, timezone('UTC', created_at), group_id, coalesce(nullif(platform, ''), 'unknown'),
       coalesce(nullif(platform, ''), 'unknown'), is_count_tokens, NULL, NULL, 0, 0,
       failed::INT, (failed AND is_business_limited)::INT, (failed AND NOT is_business_limited)::INT,
       if(fault = 429, 1, 0), if(fault = 529, 1, 0), if(fault NOT IN (429, 529), 1, 0),
       coalesce(len([1 FOR e IN upstream_errors
                     IF split_part(e.kind, ':', 1) IN ('failover', 'retry_exhausted_failover', 'failover_on_400')]), 0)
FROM failures
