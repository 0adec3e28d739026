SELECT *, if(resolved_at IS NULL, 'firing', 'resolved') AS status FROM {{alert_episodes}}
ORDER BY fired_at DESC, rule_id DESC LIMIT 100
