WITH usage AS {{measured_usage}},
owned AS (
    SELECT *, unnest(['user', 'key', 'account']) AS entity, unnest([user_id, api_key_id, account_id]) AS entity_id
    FROM usage
)
SELECT entity, entity_id, count(*) AS requests, sum(COLUMNS('tokens$'))::BIGINT,
       sum(total_cost)::DECIMAL(30,10) AS total_cost, sum(actual_cost)::DECIMAL(30,10) AS actual_cost,
       sum(account_cost) AS account_cost, avg(coalesce(duration_ms, 0)) AS avg_duration_ms
FROM owned GROUP BY entity, entity_id
UNION ALL
SELECT 'all', 0, count(*), coalesce(sum(COLUMNS('tokens$')), 0)::BIGINT,
       coalesce(sum(total_cost), 0)::DECIMAL(30,10), coalesce(sum(actual_cost), 0)::DECIMAL(30,10),
       coalesce(sum(account_cost), 0), coalesce(avg(duration_ms), 0)
FROM usage
