WITH claimed AS (
    SELECT trim(request_id, ' ') AS request, api_key_id, min(created_at) AS claimed_at,
           CASE WHEN claimed_at < TIMESTAMPTZ '2024-11-15 00:00:00+00' THEN 1
                WHEN claimed_at < TIMESTAMPTZ '2024-12-15 00:00:00+00' THEN 2 END AS moved_by
    FROM usage_logs WHERE request <> '' GROUP BY 1, 2
)
SELECT request AS request_id, api_key_id, claimed_at, if(moved_by IS NULL, 'hot', 'archive') AS store, moved_by FROM claimed
