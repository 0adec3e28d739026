WITH usable AS (
    SELECT id, concurrency, TIMESTAMPTZ '2025-01-10 12:00:00+00' AS moment, unnest(list_distinct(group_ids)) AS pool
    FROM accounts
    WHERE deleted_at IS NULL AND status = 'active' AND schedulable
      AND coalesce(greatest(rate_limit_reset_at, overload_until, temp_unschedulable_until), moment) <= moment
),
loaded AS (
    SELECT pool, concurrency,
           (SELECT count(*) FROM usage_logs WHERE account_id = a.id
            AND created_at - to_milliseconds(duration_ms) <= moment AND moment < created_at) AS running,
           (SELECT count(DISTINCT session_id) FROM usage_events WHERE account_id = a.id AND session_id <> ''
            AND created_at <= moment AND moment < created_at + to_minutes(5)) AS sessions,
           (SELECT count(*) FROM usage_logs WHERE account_id = a.id
            AND created_at < moment AND moment <= created_at + to_minutes(1)) AS sent
    FROM usable a
)
SELECT pool AS group_id, count(*) AS accounts, sum(concurrency)::BIGINT AS concurrency_max,
       sum(running)::BIGINT AS concurrency_used, sum(sessions)::BIGINT AS active_sessions, sum(sent)::BIGINT AS rpm
FROM loaded GROUP BY pool
