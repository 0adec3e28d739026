WITH gaps AS (
    SELECT *, coalesce(created_at >= lag(created_at) OVER (PARTITION BY account_id, session_id ORDER BY created_at)
                                     + to_minutes(5), true) AS opens
    FROM (SELECT DISTINCT * FROM usage_events WHERE session_id <> '')
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, session_id ORDER BY created_at) AS n FROM gaps),
sessions AS (
    SELECT account_id, session_id, min(created_at) AS started_at, max(created_at) AS last_at, count(*) AS requests,
           sum(input_tokens::BIGINT + output_tokens)::BIGINT AS tokens
    FROM numbered GROUP BY account_id, session_id, n
)
SELECT *, (SELECT count(*) FROM sessions o WHERE o.account_id = s.account_id
           AND o.started_at <= s.started_at AND s.started_at < o.last_at + to_minutes(5)) AS active_sessions
FROM sessions s
