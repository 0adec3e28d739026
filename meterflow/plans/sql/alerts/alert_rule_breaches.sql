SELECT rule_id, min(tick) AS first_tick, arg_min(value, tick) AS first_value, count(*) AS ticks,
       min(tick) FILTER (sustained) AS sustained_at
FROM {{evaluated_ticks}} WHERE breach GROUP BY rule_id, run
