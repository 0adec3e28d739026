WITH rules AS (
    SELECT id AS account_id, unnest(cooldown_rules) AS rule, generate_subscripts(cooldown_rules, 1)::INT AS rule_position
    FROM accounts
),
words AS (SELECT *, trim(unnest(rule.keywords), ' ') AS keyword, generate_subscripts(rule.keywords, 1) AS place FROM rules)
SELECT e.id AS error_id, account_id, rule_position, keyword, created_at AS paused_from,
       created_at + to_minutes(rule.duration_minutes) AS paused_until
FROM error_logs e JOIN words USING (account_id)
WHERE rule.error_code = coalesce(upstream_status_code, status_code) AND rule.duration_minutes > 0 AND keyword <> ''
  AND contains(lower(error_body), lower(keyword))
  AND strlen(left(error_body, instr(lower(error_body), lower(keyword)) + length(keyword) - 1)) <= 65536
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY rule_position, place) = 1
