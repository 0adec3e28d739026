WITH past AS (
    SELECT *, if(status IN ('operational', 'degraded'), 100, 0) AS up, TIMESTAMP '2025-01-10 12:00:00' - utc_time AS age
    FROM {{classified_probes}} WHERE utc_time < '2025-01-10 12:00:00'
)
SELECT monitor_id, model, first(status ORDER BY checked_at DESC, id DESC) AS latest_status, max(checked_at) AS latest_at,
       coalesce(avg(up) FILTER (age <= to_days(7)), 0) AS availability_7d,
       coalesce(avg(up) FILTER (age <= to_days(15)), 0) AS availability_15d,
       coalesce(avg(up) FILTER (age <= to_days(30)), 0) AS availability_30d,
       trunc(avg(latency_ms) FILTER (age <= to_days(7)))::INT AS avg_latency_7d,
       coalesce((list(status ORDER BY checked_at DESC, id DESC) FILTER (is_primary))[:60], []) AS timeline
FROM past GROUP BY 1, 2
