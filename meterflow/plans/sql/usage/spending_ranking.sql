WITH per_user AS (
    SELECT user_id, count(*) AS n, sum(tokens) AS t, sum(actual_cost) AS c,
           row_number() OVER (ORDER BY sum(actual_cost) DESC, sum(tokens) DESC, user_id) AS place
    FROM {{measured_usage}} GROUP BY user_id
),
board AS (
    SELECT least(place, 13)::INT AS position, if(place <= 12, p.user_id, NULL) AS user_id,
           if(place <= 12, coalesce(u.email, ''), 'others') AS email,
           sum(n)::BIGINT AS requests, sum(t)::BIGINT AS tokens, sum(c)::DECIMAL(30,10) AS actual_cost
    FROM per_user p LEFT JOIN users u ON u.id = p.user_id GROUP BY 1, 2, 3
)
SELECT *, (sum(requests) OVER ())::BIGINT AS all_requests, (sum(tokens) OVER ())::BIGINT AS all_tokens,
       (sum(actual_cost) OVER ())::DECIMAL(30,10) AS all_actual_cost
FROM board
