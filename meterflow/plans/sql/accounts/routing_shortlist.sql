WITH outcomes AS (
    SELECT account_id, created_at, id, 1::DOUBLE AS value, first_token_ms::DOUBLE AS ms FROM usage_logs
    UNION ALL SELECT account_id, created_at, id, 0, NULL FROM error_logs WHERE status_code >= 400
),
histories AS (
    SELECT account_id, list(value ORDER BY created_at, value DESC, id) AS results,
           list(ms ORDER BY created_at, id) FILTER (ms > 0) AS samples
    FROM outcomes WHERE created_at < TIMESTAMPTZ '2025-01-10 12:00:00+00' GROUP BY 1
),
members AS (
    SELECT unnest(list_distinct(group_ids)) AS group_id, a.id, priority, concurrency,
           list_reduce(list_prepend(1::DOUBLE, results), lambda mean, x: 0.2 * x + 0.8 * mean) AS success_rate,
           round(list_reduce(samples, lambda mean, x: 0.2 * x + 0.8 * mean), 9) AS latency,
           (SELECT count(*) FROM usage_logs u
            WHERE u.account_id = a.id AND created_at > TIMESTAMPTZ '2025-01-10 12:00:00+00'
              AND created_at - to_milliseconds(duration_ms) <= TIMESTAMPTZ '2025-01-10 12:00:00+00') AS running
    FROM accounts a LEFT JOIN histories h ON h.account_id = a.id
    WHERE deleted_at IS NULL AND status = 'active' AND schedulable
      AND (greatest(rate_limit_reset_at, overload_until, temp_unschedulable_until)
           > TIMESTAMPTZ '2025-01-10 12:00:00+00') IS NOT TRUE
),
loaded AS (
    SELECT *, if(concurrency > 0, 100 * running // concurrency, 0) AS load_percent,
           if(concurrency > 0, greatest(running - concurrency, 0), 0) AS waiting
    FROM members
),
scored AS (
    SELECT *, stddev_pop(load_percent) OVER w AS load_skew, round(
        coalesce((max(priority) OVER w - priority) / nullif(max(priority) OVER w - min(priority) OVER w, 0), 1)
        + 1 - least(load_percent, 100) / 100 + 0.7 * (1 - waiting / greatest(max(waiting) OVER w, 1))
        + 0.8 * success_rate
        + 0.5 * coalesce((max(latency) OVER w - latency) / nullif(max(latency) OVER w - min(latency) OVER w, 0), 0.5),
        9) AS score
    FROM loaded WINDOW w AS (PARTITION BY group_id)
)
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY score DESC, priority, load_percent, id)::INT AS position,
       id AS account_id, score, load_percent, waiting, load_skew
FROM scored QUALIFY position <= 7
