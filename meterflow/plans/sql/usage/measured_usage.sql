-- Usage rows with their token total, supplier-side cost, and local and UTC times.
SELECT *,
       input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens AS tokens,
       coalesce(account_stats_cost, total_cost) * coalesce(account_rate_multiplier, 1) AS account_cost,
       timezone('Asia/Shanghai', created_at) AS local_time,
       timezone('UTC', created_at) AS utc_time
FROM usage_logs
