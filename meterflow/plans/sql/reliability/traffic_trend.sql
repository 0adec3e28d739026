WITH series (bucket_seconds, first_start) AS (
    VALUES (60, TIMESTAMP '2025-01-10 11:00:00'), (300, TIMESTAMP '2025-01-09 13:00:00'), (3600, TIMESTAMP '2024-10-01')
),
buckets AS (
    SELECT bucket_seconds, unnest(range(first_start, TIMESTAMP '2025-01-10 13:00:00', to_seconds(bucket_seconds))) AS bucket
    FROM series
),
placed AS (
    SELECT *, time_bucket(to_seconds(bucket_seconds), utc_time) AS bucket
    FROM (SELECT *, unnest([60, 300, 3600]) AS bucket_seconds FROM {{logged_traffic}} WHERE NOT is_count_tokens)
),
counted AS (
    SELECT bucket_seconds, timezone('UTC', bucket) AS bucket_start, coalesce(sum(successes + errors), 0)::BIGINT AS requests,
           coalesce(sum(COLUMNS('^(tokens|.*errors|limited|upstream_.*|failovers)$')), 0)::BIGINT
    FROM buckets LEFT JOIN placed USING (bucket_seconds, bucket) GROUP BY 1, 2
)
SELECT *, if(requests = 0, 0, failovers / requests) AS switch_rate,
       round((requests / bucket_seconds)::DECIMAL(30,7), 1)::DECIMAL(20,1) AS qps,
       round((tokens / bucket_seconds)::DECIMAL(30,7), 1)::DECIMAL(20,1) AS tps
FROM counted
