SELECT provider, doc ->> (provider || '_id') AS subject, min(id) AS user_id, count(*) AS claimants,
       list(id ORDER BY id)[2:] AS other_user_ids
FROM (SELECT *, unnest(['forge', 'forum', 'oidc', 'chat']) AS provider FROM {{legacy_records}} WHERE feed = 'legacy_users')
WHERE subject <> '' GROUP BY 1, 2
