WITH states AS (
    SELECT *, TIMESTAMPTZ '2025-01-10 12:00:00+00' AS moment,
           coalesce(rate_limit_reset_at > moment, false) AS limited, coalesce(overload_until > moment, false) AS swamped,
           status = 'active' AND schedulable AND NOT limited AND NOT swamped
               AND NOT coalesce(temp_unschedulable_until > moment, false) AS usable
    FROM accounts WHERE deleted_at IS NULL
),
loaded AS (
    SELECT *, (SELECT count(*) FROM usage_logs l WHERE l.account_id = s.id
               AND l.created_at - to_milliseconds(duration_ms) <= moment AND moment < l.created_at) AS running
    FROM states s
),
memberships AS (
    SELECT id, 'platform' AS scope, platform AS subject FROM states
    UNION SELECT id, 'group', unnest(group_ids)::VARCHAR FROM states
    UNION SELECT id, 'proxy', proxy_id::VARCHAR FROM states
)
SELECT scope, subject, count(*) AS total, count(*) FILTER (usable) AS available,
       count(*) FILTER (limited AND status <> 'error') AS rate_limited,
       count(*) FILTER (swamped AND status <> 'error') AS overloaded, count(*) FILTER (status = 'error') AS in_error,
       sum(if(usable, concurrency, 0))::BIGINT AS capacity, sum(if(usable, running, 0))::BIGINT AS in_flight
FROM memberships JOIN loaded USING (id) WHERE subject IS NOT NULL GROUP BY 1, 2
