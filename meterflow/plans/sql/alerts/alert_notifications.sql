WITH RECURSIVE judged AS MATERIALIZED (
    SELECT rule_id, fired_at,
           CASE upper(trim(severity, ' ')) WHEN 'P0' THEN 'critical' WHEN 'P1' THEN 'warning' ELSE 'info' END AS level,
           CASE WHEN level = 'info' THEN 'below_minimum'
                WHEN fired_at >= TIMESTAMPTZ '2024-12-31 16:00:00+00' AND fired_at < TIMESTAMPTZ '2025-01-01 16:00:00+00'
                THEN 'muted' END AS held_back
    FROM {{alert_episodes}}
),
queued AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY fired_at, rule_id) AS n FROM judged WHERE held_back IS NULL),
walked AS (
    SELECT 0::BIGINT AS n, false AS sent, NULL::TIMESTAMPTZ AS latest, NULL::TIMESTAMPTZ AS before_latest
    UNION ALL
    SELECT q.n, coalesce(fired_at >= before_latest + to_hours(1), true) AS fits,
           if(fits, fired_at, latest), if(fits, latest, before_latest)
    FROM walked w JOIN queued q ON q.n = w.n + 1
)
SELECT rule_id, fired_at, level, if(sent, 'sent', 'rate_limited') AS outcome FROM queued JOIN walked USING (n)
UNION ALL
SELECT rule_id, fired_at, level, held_back FROM judged WHERE held_back IS NOT NULL
