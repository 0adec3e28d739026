WITH recent AS (SELECT *, local_time::DATE AS day FROM {{measured_usage}} WHERE day BETWEEN '2024-12-12' AND '2025-01-10'),
days AS (SELECT account_id, day, count(*) AS n, sum(account_cost) AS cost FROM recent GROUP BY ALL),
peaks AS (
    SELECT account_id, first(day ORDER BY cost DESC, day) AS peak_cost_day, first(day ORDER BY n DESC, day) AS peak_request_day
    FROM days GROUP BY account_id
)
SELECT account_id, count(DISTINCT day)::INT AS active_days, count(*) AS requests, sum(r.account_cost) AS account_cost,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, count(DISTINCT model) AS models,
       count(*) / active_days AS avg_daily_requests, sum(tokens) / active_days AS avg_daily_tokens,
       sum(r.account_cost)::DOUBLE / active_days AS avg_daily_cost, coalesce(avg(duration_ms), 0) AS avg_duration_ms,
       peak_cost_day, peak_request_day
FROM recent r JOIN peaks USING (account_id) GROUP BY account_id, peak_cost_day, peak_request_day
