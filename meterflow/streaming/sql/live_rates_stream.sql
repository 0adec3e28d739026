WITH seen AS (SELECT *, unnest(range(1, 61)) AS later FROM (SELECT DISTINCT * FROM usage_events))
SELECT timezone('UTC', time_bucket(to_seconds(5), timezone('UTC', created_at)) + to_seconds(5 * later)) AS tick,
       count(*) FILTER (later <= 12) AS requests,
       (sum(input_tokens::BIGINT + output_tokens + cache_creation_tokens + cache_read_tokens) FILTER (later <= 12))::BIGINT
           AS tokens,
       round((requests / 60)::DECIMAL(30,6), 1)::DECIMAL(20,1) AS qps, count(*) // 5 AS rpm,
       floor(sum(input_tokens::BIGINT + output_tokens) / 5)::BIGINT AS tpm
FROM seen GROUP BY 1 HAVING requests > 0
