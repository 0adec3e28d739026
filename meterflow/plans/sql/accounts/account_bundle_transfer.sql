SELECT id, name, platform, type, concurrency, priority, rate_multiplier, proxy_id, group_ids,
       coalesce(len(cooldown_rules), 0)::INT AS cooldown_rule_count, expires_at, auto_pause_on_expired
FROM accounts
WHERE deleted_at IS NULL AND '' NOT IN (trim(name, ' '), trim(platform, ' '), trim(type, ' '))
  AND least(concurrency, priority, rate_multiplier) >= 0
