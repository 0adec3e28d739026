WITH observed AS (
    SELECT platform, unnest(['duration', 'first_token']) AS metric, unnest([duration_ms, first_token_ms]) AS ms
    FROM {{logged_traffic}}
),
exact AS (
    SELECT coalesce(platform, 'all') AS scope, metric, count(*) AS samples,
           quantile_cont(ms, 0.5) AS p50, quantile_cont(ms, 0.9) AS p90, quantile_cont(ms, 0.95) AS p95,
           quantile_cont(ms, 0.99) AS p99, avg(ms) AS mean, max(ms) AS maximum
    FROM observed WHERE ms IS NOT NULL GROUP BY GROUPING SETS ((platform, metric), (metric))
)
SELECT scope AS platform, metric, samples, round(COLUMNS('^(p\d\d|mean)$')::DECIMAL(20,6))::INT, maximum FROM exact
