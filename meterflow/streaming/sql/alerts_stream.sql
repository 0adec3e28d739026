WITH RECURSIVE rules (rule_id, minutes, streak, cooldown) AS (VALUES (1, 5, 5, 20), (2, 5, 5, 15), (3, 1, 1, 15)),
seen AS (
    SELECT rule_id, successes, sla_errors, date_trunc('minute', utc_time) + to_minutes(unnest(generate_series(1, minutes))) AS tick
    FROM (SELECT *, unnest([1, 2, 3]) AS rule_id FROM {{logged_traffic}}) JOIN rules USING (rule_id)
    WHERE NOT is_count_tokens AND successes + sla_errors > 0
),
judged AS (
    SELECT rule_id, tick, round((100 * sum(if(rule_id = 2, successes, sla_errors)) / count(*))::DECIMAL(18,10), 2) AS value,
           CASE rule_id WHEN 1 THEN value > 5 WHEN 2 THEN value < 95 ELSE value > 20 END AS breach
    FROM seen GROUP BY 1, 2
),
ticks AS (
    SELECT *, count(*) FILTER (breach) OVER (PARTITION BY rule_id ORDER BY tick RANGE to_minutes(streak - 1) PRECEDING) = streak
               AS sustained
    FROM judged JOIN rules USING (rule_id)
),
candidates AS MATERIALIZED (
    SELECT *, min(if(sustained, NULL, tick)) OVER (PARTITION BY rule_id ORDER BY tick DESC) AS resolved FROM ticks
    QUALIFY sustained
),
firings AS (
    SELECT rule_id, min(tick) AS tick FROM candidates GROUP BY 1
    UNION ALL
    SELECT f.rule_id, min(n.tick)
    FROM firings f JOIN candidates c USING (rule_id, tick)
    JOIN candidates n ON n.rule_id = f.rule_id AND n.tick > c.resolved AND n.tick >= f.tick + to_minutes(c.cooldown)
    GROUP BY 1
)
SELECT rule_id, timezone('UTC', tick) AS fired_at, value::DOUBLE AS metric_value, timezone('UTC', resolved) AS resolved_at
FROM firings JOIN candidates USING (rule_id, tick)
