SELECT id, sampled_at, CASE WHEN NOT db_ok THEN 0 WHEN NOT cache_ok THEN 50 ELSE 100 END AS storage_score,
       (least(greatest(5 * (100 - coalesce(cpu_usage_percent, 0)), 0), 100)
        + least(greatest(100 * (100 - coalesce(memory_usage_percent, 0)) / 15, 0), 100)) / 2 AS compute_score,
       coalesce(len([1 FOR j IN jobs IF (j.last_error_at IS NOT NULL AND (j.last_success_at >= j.last_error_at) IS NOT TRUE)
                     OR j.last_success_at < sampled_at - to_minutes(15)]), 0)::INT AS failing_jobs,
       coalesce(100 - 100 * failing_jobs / nullif(len([1 FOR j IN jobs IF j IS NOT NULL]), 0), 100) AS job_score,
       0.4 * storage_score + 0.3 * (compute_score + job_score) AS score,
       [f FOR f IN [if(NOT db_ok, 'db_down', NULL), if(NOT cache_ok, 'cache_down', NULL),
                    CASE WHEN cpu_usage_percent > 90 THEN 'cpu_critical' WHEN cpu_usage_percent > 80 THEN 'cpu_warning' END,
                    CASE WHEN memory_usage_percent > 90 THEN 'memory_critical' WHEN memory_usage_percent > 85 THEN 'memory_warning' END]
        IF f IS NOT NULL] AS findings
FROM gauge_samples WHERE kind = 'host'
