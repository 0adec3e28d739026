WITH routed AS (
    SELECT *, unnest(['group', 'inbound_endpoint']) AS dimension,
           unnest([coalesce(group_id, 0)::VARCHAR, coalesce(nullif(trim(inbound_endpoint, ' '), ''), 'unknown')]) AS value
    FROM {{measured_usage}}
),
per_user AS (
    SELECT dimension, value, user_id, count(*) AS requests, sum(tokens)::BIGINT AS tokens,
           sum(total_cost)::DECIMAL(30,10) AS total_cost, sum(actual_cost)::DECIMAL(30,10) AS actual_cost
    FROM routed GROUP BY ALL
)
SELECT dimension, value,
       (row_number() OVER (PARTITION BY dimension, value ORDER BY actual_cost DESC, user_id))::INT AS position,
       user_id, coalesce(email, '') AS email, requests, tokens, total_cost, actual_cost
FROM per_user LEFT JOIN users ON users.id = user_id
QUALIFY position <= 50
