-- The rows that the hourly rollup covers, once for each of their scopes.
SELECT * FROM (
    SELECT * EXCLUDE (platform, group_id), unnest(['overall', 'platform', 'group']) AS level,
           unnest(['', group_platform, group_platform]) AS platform, unnest([0, 0, t.group_id]) AS group_id
    FROM {{logged_traffic}} t WHERE NOT is_count_tokens AND group_platform IS NOT NULL
) WHERE group_id IS NOT NULL
