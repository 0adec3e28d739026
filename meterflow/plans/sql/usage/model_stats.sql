WITH routed AS (
    SELECT *, coalesce(nullif(trim(requested_model, ' '), ''), model) AS asked,
           coalesce(nullif(trim(upstream_model, ' '), ''), asked) AS served
    FROM {{measured_usage}}
),
labelled AS (
    SELECT *, unnest(['requested_model', 'upstream_model', 'model_path']) AS dimension,
           unnest([asked, served, asked || ' -> ' || served]) AS value
    FROM routed
)
SELECT dimension, value, count(*) AS requests, sum(input_tokens)::BIGINT AS input_tokens,
       sum(output_tokens)::BIGINT AS output_tokens, sum(cache_creation_tokens)::BIGINT AS cache_creation_tokens,
       sum(cache_read_tokens)::BIGINT AS cache_read_tokens, sum(tokens)::BIGINT AS tokens,
       sum(total_cost)::DECIMAL(30,10) AS total_cost, sum(actual_cost)::DECIMAL(30,10) AS actual_cost,
       sum(account_cost) AS account_cost, coalesce(avg(duration_ms), 0) AS avg_duration_ms
FROM labelled GROUP BY ALL
