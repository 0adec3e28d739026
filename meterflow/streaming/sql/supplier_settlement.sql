SELECT *, sum(account_cost) OVER (PARTITION BY account_id ORDER BY event_id) AS account_spent
FROM (
    SELECT event_id, account_id, total_cost, actual_cost, s.cost AS account_stats_cost,
           if(a.rate_multiplier >= 0, a.rate_multiplier, 1)::DECIMAL(10,4) AS account_rate_multiplier,
           (coalesce(s.cost, total_cost) * account_rate_multiplier)::DECIMAL(38,14) AS account_cost
    FROM {{meter_usage_stream}} JOIN (SELECT DISTINCT event_id, account_id FROM usage_events) USING (event_id)
    LEFT JOIN {{supplier_costs}} s USING (event_id) LEFT JOIN accounts a ON a.id = account_id
)
