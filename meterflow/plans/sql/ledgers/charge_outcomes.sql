-- The fingerprint has no fixed form and is left out.
WITH charges AS (
    SELECT 1 AS is_event, event_id AS id, trim(request_id, ' ') AS request, * EXCLUDE (event_id) FROM usage_events
    UNION ALL BY NAME
    SELECT 0 AS is_event, request_id AS request, * FROM usage_logs
),
compared AS (
    SELECT is_event, id, request, api_key_id, count(*) AS deliveries,
           to_json([user_id, account_id, coalesce(subscription_id, 0), billing_type, input_tokens, output_tokens,
                    cache_creation_tokens, cache_read_tokens, image_count])
           || to_json([coalesce(trim(t, ' '), '') FOR t IN [model, service_tier, reasoning_effort]]) AS content
    FROM charges GROUP BY ALL
)
SELECT id AS event_id,
       CASE WHEN coalesce(request, '') = '' THEN 'invalid' WHEN row_number() OVER w = 1 THEN 'applied'
            WHEN content = first_value(content) OVER w THEN 'duplicate' ELSE 'conflict' END AS outcome,
       deliveries
FROM compared WINDOW w AS (PARTITION BY request, api_key_id ORDER BY is_event, id)
QUALIFY is_event = 1
