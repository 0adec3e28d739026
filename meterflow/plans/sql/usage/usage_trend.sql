WITH labelled AS (
    SELECT *, unnest(['hour', 'day', 'week', 'month']) AS granularity,
           unnest([strftime(local_time, '%Y-%m-%d %H:00'), strftime(local_time, '%Y-%m-%d'),
                   strftime(local_time, '%G-%V'), strftime(local_time, '%Y-%m')]) AS bucket
    FROM {{measured_usage}}
)
SELECT granularity, bucket, count(*) AS requests, sum(COLUMNS('tokens$'))::BIGINT,
       sum(total_cost)::DECIMAL(30,10) AS total_cost, sum(actual_cost)::DECIMAL(30,10) AS actual_cost,
       coalesce(100 * sum(cache_read_tokens) / nullif(sum(cache_read_tokens) + sum(cache_creation_tokens), 0), 0)
           AS cache_hit_rate
FROM labelled GROUP BY granularity, bucket
