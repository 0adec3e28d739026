WITH loaded AS (
    SELECT a.platform, a.group_ids, a.concurrency, r.in_flight AS held, r.waiting AS queued
    FROM accounts a LEFT JOIN (
        SELECT DISTINCT ON (account_id) * FROM gauge_samples
        WHERE kind = 'account' AND sampled_at <= TIMESTAMPTZ '2025-01-10 12:00:00+00' ORDER BY sampled_at DESC, id DESC
    ) r ON r.account_id = a.id
    WHERE a.deleted_at IS NULL
)
SELECT scope, subject, count(*) AS accounts, coalesce(sum(held), 0)::BIGINT AS in_flight,
       coalesce(sum(queued), 0)::BIGINT AS waiting, sum(concurrency)::BIGINT AS capacity,
       if(capacity > 0, 100 * in_flight / capacity, NULL) AS load_percent
FROM (SELECT 'platform' AS scope, platform AS subject, * FROM loaded
      UNION ALL SELECT 'group', unnest(list_distinct(group_ids))::VARCHAR, * FROM loaded)
GROUP BY 1, 2
