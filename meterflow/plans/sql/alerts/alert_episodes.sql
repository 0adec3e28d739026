WITH RECURSIVE ticks AS (
    SELECT *, min(if(sustained, NULL, tick)) OVER (PARTITION BY rule_id ORDER BY tick DESC) AS resolved_at
    FROM {{evaluated_ticks}}
),
candidates AS MATERIALIZED (
    FROM ticks WHERE sustained AND coalesce(len([1 FOR s IN silences IF s.starts_at <= tick AND tick < s.ends_at]), 0) = 0
),
firings AS (
    SELECT rule_id, min(tick) AS tick FROM candidates GROUP BY 1
    UNION ALL
    SELECT f.rule_id, min(n.tick)
    FROM firings f JOIN candidates c USING (rule_id, tick)
    JOIN candidates n ON n.rule_id = f.rule_id AND n.tick > c.resolved_at
                     AND n.tick >= f.tick + to_minutes(coalesce(c.cooldown_minutes, 0))
    GROUP BY 1
)
SELECT rule_id, tick AS fired_at, group_id, severity, value AS metric_value, resolved_at
FROM firings JOIN candidates USING (rule_id, tick)
