WITH counted AS (
    SELECT coalesce(group_id, 0) AS group_id,
           [count(*) FILTER (duration_ms < 100), count(*) FILTER (duration_ms BETWEEN 100 AND 199),
            count(*) FILTER (duration_ms BETWEEN 200 AND 499), count(*) FILTER (duration_ms BETWEEN 500 AND 999),
            count(*) FILTER (duration_ms BETWEEN 1000 AND 1999), count(*) FILTER (duration_ms >= 2000)] AS counts
    FROM usage_logs GROUP BY 1
)
SELECT group_id, unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['0-100ms', '100-200ms', '200-500ms', '500-1000ms', '1000-2000ms', '2000ms+']) AS label,
       unnest(counts) AS requests
FROM counted
