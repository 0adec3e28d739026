-- Every tick at which an enabled rule has a value, with its place in the run of breaches that it belongs to.
WITH rules AS (SELECT group_id, unnest(rule) FROM (SELECT id AS group_id, unnest(alert_rules) AS rule FROM service_groups)),
seen AS (
    SELECT r.id AS rule_id, successes + sla_errors AS served,
           CASE metric_type WHEN 'success_rate' THEN successes WHEN 'error_rate' THEN sla_errors
                            WHEN 'upstream_error_rate' THEN upstream_other END AS counted,
           date_trunc('minute', utc_time) + to_minutes(unnest(generate_series(1, greatest(window_minutes, 1)))) AS moment
    FROM {{logged_traffic}} JOIN rules r USING (group_id) WHERE enabled AND NOT is_count_tokens
),
valued AS (
    SELECT rule_id, timezone('UTC', moment) AS tick, round((100 * sum(counted) / sum(served))::DECIMAL(18,10), 2)::DOUBLE AS value
    FROM seen WHERE counted IS NOT NULL GROUP BY 1, 2 HAVING sum(served) > 0
),
judged AS (
    SELECT *, coalesce(CASE operator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                                     WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
                                     WHEN '==' THEN value = threshold WHEN '!=' THEN value <> threshold END, false) AS breach
    FROM valued JOIN rules ON id = rule_id
),
grouped AS (SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY rule_id, breach ORDER BY tick)) AS run FROM judged)
SELECT *, breach AND row_number() OVER (PARTITION BY rule_id, breach, run ORDER BY tick) >= greatest(sustained_minutes, 1)
           AS sustained
FROM grouped
