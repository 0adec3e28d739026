WITH windows AS (
    SELECT id AS account_id, window_cost_limit AS allowed, TIMESTAMPTZ '2025-01-10 12:00:00+00' AS moment,
           if(session_window_start IS NOT NULL AND session_window_end > moment, session_window_start, moment) AS window_start
    FROM accounts WHERE deleted_at IS NULL
),
past AS (
    SELECT w.*, tokens AS t, total_cost AS listed, actual_cost AS paid, account_cost AS supplied,
           created_at >= window_start AS inside, local_time >= '2025-01-10' AS today
    FROM windows w LEFT JOIN {{measured_usage}} l ON l.account_id = w.account_id AND created_at <= moment
)
SELECT account_id, window_start, count(*) FILTER (inside) AS requests, sum(if(inside, t, 0))::BIGINT AS tokens,
       sum(if(inside, listed, 0))::DECIMAL(30,10) AS total_cost, sum(if(inside, paid, 0))::DECIMAL(30,10) AS actual_cost,
       sum(if(inside, supplied, 0)) AS account_cost, count(*) FILTER (today) AS today_requests,
       sum(if(today, supplied, 0)) AS today_account_cost,
       CASE WHEN coalesce(allowed, 0) <= 0 OR total_cost < allowed THEN 'open' WHEN total_cost < allowed + 10 THEN 'sticky_only'
            ELSE 'closed' END AS state
FROM past GROUP BY account_id, window_start, allowed
