WITH cells AS (
    SELECT l.id, strftime(utc_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS time, k.name AS key_name, model, inbound_endpoint,
           CASE WHEN request_type IN (1, 2, 3) THEN ['sync', 'stream', 'ws'][request_type]
                WHEN ws_mode THEN 'ws' WHEN stream THEN 'stream' ELSE 'sync' END AS kind,
           input_tokens, output_tokens, cache_read_tokens, cache_creation_tokens,
           round(actual_cost, 8) AS billed_cost, round(total_cost, 8) AS original_cost, first_token_ms, duration_ms
    FROM {{measured_usage}} l LEFT JOIN api_keys k ON k.id = l.api_key_id AND k.deleted_at IS NULL
)
SELECT id, regexp_replace(coalesce(COLUMNS(* EXCLUDE (id))::VARCHAR, ''), '^([-=+@\t\r])', '''\1') FROM cells
