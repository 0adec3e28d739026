SELECT id, api_key_id, request_id AS old_request_id, if(request_id = '', 'empty', 'repeat') AS reason,
       if(request_id = '', NULL, min(id) OVER (PARTITION BY request_id, api_key_id)) AS kept_id
FROM usage_logs WHERE request_id IS NOT NULL
QUALIFY request_id = '' OR id > kept_id
