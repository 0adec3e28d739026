WITH per_user AS (
    SELECT coalesce(nullif(trim(requested_model, ' '), ''), model) AS asked, user_id, count(*) AS requests,
           sum(tokens)::BIGINT AS tokens, sum(total_cost)::DECIMAL(30,10) AS total_cost,
           sum(actual_cost)::DECIMAL(30,10) AS actual_cost
    FROM {{measured_usage}} GROUP BY ALL
)
SELECT asked AS model, (row_number() OVER (PARTITION BY asked ORDER BY actual_cost DESC, user_id))::INT AS position,
       user_id, coalesce(email, '') AS email, requests, tokens, total_cost, actual_cost
FROM per_user LEFT JOIN users ON users.id = user_id
QUALIFY position <= 50
