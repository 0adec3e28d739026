WITH owned AS (
    SELECT *, unnest(['user', 'key']) AS entity, unnest([user_id, api_key_id]) AS entity_id FROM {{measured_usage}}
),
picked AS (
    SELECT entity, entity_id, (row_number() OVER (PARTITION BY entity ORDER BY sum(tokens) DESC, entity_id))::INT AS position
    FROM owned GROUP BY entity, entity_id QUALIFY position <= if(entity = 'user', 12, 5)
)
SELECT entity, entity_id, local_time::DATE AS day, position, coalesce(if(entity = 'user', u.email, k.name), '') AS name,
       count(*) AS requests, sum(tokens)::BIGINT AS tokens, sum(actual_cost)::DECIMAL(30,10) AS actual_cost
FROM owned JOIN picked USING (entity, entity_id)
LEFT JOIN users u ON u.id = entity_id LEFT JOIN api_keys k ON k.id = entity_id
GROUP BY 1, 2, 3, 4, 5
