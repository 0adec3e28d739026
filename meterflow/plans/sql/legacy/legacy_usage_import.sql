SELECT id, (doc ->> 'user_id')::BIGINT AS user_id, (doc ->> 'token_id')::BIGINT AS api_key_id,
       (doc ->> 'channel_id')::BIGINT AS account_id,
       coalesce(nullif(left(doc ->> 'request_id', 64), ''), 'legacy-log-' || id) AS request_id,
       coalesce(nullif(left(doc ->> 'model_name', 100), ''), 'unknown') AS model,
       coalesce((doc ->> 'prompt_tokens')::INT, 0) AS input_tokens, coalesce((doc ->> 'completion_tokens')::INT, 0) AS output_tokens,
       (abs(coalesce((doc ->> 'quota')::BIGINT, 0)) * 0.000002)::DECIMAL(20,10) AS cost,
       nullif((doc ->> 'use_time')::INT, 0) AS duration_ms,
       if((doc ->> 'created_at')::BIGINT > 0, to_timestamp((doc ->> 'created_at')::BIGINT), TIMESTAMPTZ '2025-01-10 12:00:00+00')
           AS created_at
FROM {{legacy_records}}
WHERE feed = 'legacy_logs' AND (doc ->> 'type') = '2' AND user_id IN (SELECT id FROM {{legacy_users_import}})
  AND api_key_id IN (SELECT id FROM {{legacy_keys_import}} WHERE id <> 0)
  AND account_id IN (SELECT id FROM {{legacy_accounts_import}} WHERE id <> 0)
QUALIFY id = min(id) OVER (PARTITION BY request_id, api_key_id)
