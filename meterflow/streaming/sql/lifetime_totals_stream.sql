WITH owned AS (
    SELECT *, unnest(['user', 'key', 'account']) AS entity, unnest([user_id, api_key_id, account_id]) AS entity_id
    FROM {{measured_usage}}
)
SELECT entity, entity_id, count(*) AS requests, sum(tokens)::BIGINT AS tokens,
       sum(actual_cost)::DECIMAL(30,10) AS actual_cost, sum(account_cost) AS account_cost, max(created_at) AS last_used_at
FROM owned GROUP BY ALL
