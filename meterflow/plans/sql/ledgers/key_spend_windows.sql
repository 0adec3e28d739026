WITH RECURSIVE charges AS MATERIALIZED (
    SELECT api_key_id, created_at, actual_cost, period, to_hours(hours) AS length,
           if(period = '5h', created_at, timezone('Asia/Shanghai', local_time::DATE::TIMESTAMP)) AS would_start
    FROM (SELECT *, unnest(['5h', '1d', '7d']) AS period, unnest([5, 24, 168]) AS hours FROM {{measured_usage}})
    WHERE actual_cost > 0
),
windows AS (
    SELECT api_key_id, period, min(would_start) AS window_start FROM charges GROUP BY 1, 2
    UNION ALL
    SELECT api_key_id, period, min(would_start) FROM windows JOIN charges USING (api_key_id, period)
    WHERE created_at >= window_start + length GROUP BY 1, 2
)
SELECT api_key_id, period, window_start, count(*) AS charges, sum(actual_cost)::DECIMAL(30,10) AS spent,
       coalesce(spent >= nullif(greatest(any_value(
           CASE period WHEN '5h' THEN rate_limit_5h WHEN '1d' THEN rate_limit_1d ELSE rate_limit_7d END), 0), 0), false)
           AS limit_reached
FROM windows JOIN charges USING (api_key_id, period) LEFT JOIN api_keys ON id = api_key_id
WHERE created_at >= window_start AND created_at < window_start + length GROUP BY 1, 2, 3
