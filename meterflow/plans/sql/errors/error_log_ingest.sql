WITH bodies AS (
    SELECT id, status_code, if(json_valid(response_body), response_body, '{}') AS body,
           coalesce(json_type(body, '$.error') = 'OBJECT', false) AS nested
    FROM exchanges
    WHERE status_code >= 400 AND NOT contains(request_path, '/count_tokens')
      AND NOT contains(lower(coalesce(response_body, '')), 'context canceled')
),
typed AS (
    SELECT id, status_code, if(nested, '', coalesce(body ->> '$.code', '')) AS code,
           lower(if(nested, body ->> '$.error.message', body ->> '$.message')) AS message,
           coalesce(nullif(regexp_extract(body ->> '$.error.type', '^(invalid_request|authentication|rate_limit|billing|'
                    || 'subscription|upstream|overloaded|not_found|forbidden)_error$', 1), ''), 'api') AS kind,
           code IN ('INSUFFICIENT_BALANCE', 'USAGE_LIMIT_EXCEEDED', 'SUBSCRIPTION_NOT_FOUND', 'SUBSCRIPTION_INVALID') AS unpaid
    FROM bodies
)
SELECT id, status_code, kind || '_error' AS error_type,
       CASE WHEN unpaid OR kind IN ('billing', 'subscription', 'invalid_request')
                 OR (kind = 'rate_limit' AND regexp_matches(message, 'concurrency|pending|queue')) THEN 'request'
            WHEN kind = 'authentication' THEN 'auth'
            WHEN kind IN ('rate_limit', 'upstream', 'overloaded') THEN 'upstream'
            WHEN kind = 'api' AND contains(message, 'no available accounts') THEN 'routing'
            ELSE 'internal' END AS error_phase,
       CASE WHEN error_phase IN ('request', 'auth') THEN 'client' WHEN error_phase = 'upstream' THEN 'provider'
            ELSE 'platform' END AS error_owner,
       CASE WHEN kind IN ('invalid_request', 'authentication', 'billing', 'subscription') THEN 'P3'
            WHEN status_code = 429 OR status_code >= 500 THEN 'P1' ELSE 'P2' END AS severity,
       unpaid OR code = 'USER_INACTIVE' AS is_business_limited
FROM typed
