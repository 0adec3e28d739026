WITH events AS (
    SELECT DISTINCT event_id, nullif(trim(request_id, ' '), '') AS request, api_key_id, model, created_at,
           CASE WHEN request_type IN (1, 2, 3) THEN request_type WHEN ws_mode THEN 3 WHEN stream THEN 2 ELSE 1 END AS kind
    FROM usage_events
)
SELECT event_id, request AS request_id, api_key_id, trim(model, ' ') AS requested_model, kind::SMALLINT AS request_type,
       kind > 1 AS stream, kind = 3 AS ws_mode, timezone('UTC', created_at)::DATE AS usage_date
FROM events e
WHERE NOT EXISTS (FROM usage_logs l WHERE l.request_id = e.request AND l.api_key_id = e.api_key_id)
  AND NOT EXISTS (FROM events o WHERE o.request = e.request AND o.api_key_id = e.api_key_id AND o.event_id < e.event_id)
