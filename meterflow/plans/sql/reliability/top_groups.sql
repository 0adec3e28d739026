WITH counted AS (
    SELECT g.platform, group_id, tokens FROM {{measured_usage}} JOIN service_groups g ON g.id = group_id
    UNION ALL
    SELECT platform, group_id, 0 FROM error_logs
    WHERE status_code >= 400 AND group_id IS NOT NULL AND platform <> '' AND NOT is_count_tokens
)
SELECT c.platform, (row_number() OVER (PARTITION BY c.platform ORDER BY count(*) DESC, group_id))::INT AS position,
       group_id, coalesce(any_value(g.name), '') AS group_name, count(*) AS requests, sum(tokens)::BIGINT AS tokens
FROM counted c LEFT JOIN service_groups g ON g.id = group_id
GROUP BY c.platform, group_id QUALIFY position <= 10
