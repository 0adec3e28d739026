WITH entities AS (
    SELECT 'user' AS entity, id AS entity_id FROM users WHERE deleted_at IS NULL
    UNION ALL SELECT 'key', id FROM api_keys WHERE deleted_at IS NULL
    UNION ALL SELECT 'group', id FROM service_groups WHERE deleted_at IS NULL
),
past AS (
    SELECT id, tokens AS t, actual_cost AS c, input_tokens::BIGINT + output_tokens AS uncached,
           utc_time >= '2024-12-11 12:00:00' AS recent, local_time >= '2025-01-10' AS today,
           utc_time >= '2025-01-10 11:55:00' AS latest,
           unnest(['user', 'key', 'group']) AS entity, unnest([user_id, api_key_id, group_id]) AS entity_id
    FROM {{measured_usage}} WHERE utc_time < '2025-01-10 12:00:00'
)
SELECT entity, entity_id, count(id) AS requests, coalesce(sum(t), 0)::BIGINT AS tokens,
       coalesce(sum(c), 0)::DECIMAL(30,10) AS actual_cost,
       count(id) FILTER (recent) AS recent_requests, coalesce(sum(t) FILTER (recent), 0)::BIGINT AS recent_tokens,
       coalesce(sum(c) FILTER (recent), 0)::DECIMAL(30,10) AS recent_actual_cost,
       count(id) FILTER (today) AS today_requests, coalesce(sum(t) FILTER (today), 0)::BIGINT AS today_tokens,
       coalesce(sum(c) FILTER (today), 0)::DECIMAL(30,10) AS today_actual_cost,
       count(id) FILTER (latest) // 5 AS rpm,
       coalesce(sum(if(entity = 'key', t, uncached)) FILTER (latest), 0)::BIGINT // 5 AS tpm
FROM entities LEFT JOIN past USING (entity, entity_id) GROUP BY entity, entity_id
