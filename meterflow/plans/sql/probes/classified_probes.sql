-- Uptime checks with their status.
SELECT *, timezone('UTC', checked_at) AS utc_time,
       CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'error'
            WHEN NOT list_contains(regexp_extract_all(coalesce(response_text, ''), '-?[0-9]+'), expected_answer) THEN 'failed'
            WHEN latency_ms >= 6000 THEN 'degraded' ELSE 'operational' END AS status
FROM probe_results
