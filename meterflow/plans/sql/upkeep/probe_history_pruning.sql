SELECT monitor_id, model,
       count(*) FILTER (checked_at >= TIMESTAMPTZ '2024-12-11 12:00:00+00' OR age <= if(is_primary, 60, 50)) AS kept,
       count(*) - kept AS deleted
FROM (SELECT *, row_number() OVER (PARTITION BY monitor_id, model, is_primary, checked_at < TIMESTAMPTZ '2025-01-10 12:00:00+00'
                                   ORDER BY checked_at DESC, id DESC) AS age FROM probe_results)
GROUP BY 1, 2
