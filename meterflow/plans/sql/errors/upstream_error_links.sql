WITH keyed AS (
    SELECT *, nullif(trim(request_id, ' '), '') AS request, nullif(trim(client_request_id, ' '), '') AS client FROM error_logs
),
suppliers AS (FROM keyed WHERE error_phase = 'upstream' AND error_owner = 'provider'),
linked AS (
    SELECT e.id AS error_id, 'request_id' AS matched_on, s.* FROM keyed e JOIN suppliers s ON s.request = e.request
    WHERE e.status_code >= 400
    UNION ALL
    SELECT e.id, 'client_request_id', s.* FROM keyed e JOIN suppliers s ON s.client = e.client
    WHERE e.status_code >= 400 AND e.request IS NULL
)
SELECT error_id AS id, matched_on, count(*) AS links, count(DISTINCT account_id) AS accounts,
       first(l.id ORDER BY created_at DESC, l.id DESC) AS latest_link_id
FROM linked l WHERE l.id <> error_id GROUP BY 1, 2
