SELECT id, coalesce(nullif(left(doc ->> 'name', 100), ''), 'legacy-channel-' || id) AS name,
       CASE WHEN (doc ->> 'type') = '14' THEN 'aster' WHEN (doc ->> 'type') IN ('24', '41') THEN 'cirro' ELSE 'borea' END AS platform,
       if((doc ->> 'status') = '1', 'active', 'disabled') AS status, coalesce((doc ->> 'priority')::INT, 50) AS priority,
       list_sort(list_distinct([coalesce(nullif(trim(p, ' '), ''), 'default') FOR p IN string_split(coalesce(doc ->> 'group', ''), ',')]))
           AS group_names
FROM {{legacy_records}}
WHERE feed = 'legacy_channels' AND lower(trim(doc ->> 'key', ' ')) IS DISTINCT FROM 'account-pool'
  AND (if(json_valid(doc ->> 'setting'), doc ->> 'setting', '{}') ->> '$.account_pool_enabled') IS DISTINCT FROM 'true'
