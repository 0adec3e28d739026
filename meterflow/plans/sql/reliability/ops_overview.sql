WITH scoped AS (
    SELECT * REPLACE (unnest([platform, 'all']) AS platform) FROM {{logged_traffic}} WHERE NOT is_count_tokens
),
minutes AS (
    SELECT date_trunc('minute', utc_time) AS minute, platform, sum(COLUMNS('^(successes|tokens|.*errors|limited|upstream_.*)$'))
    FROM scoped GROUP BY 1, 2
),
days AS (
    SELECT minute::DATE AS day, platform, sum(COLUMNS(* EXCLUDE (minute, platform)))::BIGINT,
           max(successes + errors) AS top_requests, max(tokens) AS top_tokens, nullif(sum(successes + sla_errors), 0) AS served
    FROM minutes GROUP BY 1, 2
)
SELECT * EXCLUDE (top_requests, top_tokens, served),
       round(coalesce(successes / served, 0)::DECIMAL(30,12), 4)::DECIMAL(10,4) AS sla,
       round(coalesce(sla_errors / served, 0)::DECIMAL(30,12), 4)::DECIMAL(10,4) AS error_rate,
       round(coalesce(upstream_other / served, 0)::DECIMAL(30,12), 4)::DECIMAL(10,4) AS upstream_error_rate,
       round(((successes + errors) / 86400)::DECIMAL(30,9), 1)::DECIMAL(20,1) AS avg_qps,
       round((top_requests / 60)::DECIMAL(30,6), 1)::DECIMAL(20,1) AS peak_qps,
       round((top_tokens / 60)::DECIMAL(30,6), 1)::DECIMAL(20,1) AS peak_tps
FROM days
