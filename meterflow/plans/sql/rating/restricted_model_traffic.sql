WITH named AS (
    SELECT e.group_id, e.created_at,
           [m FOR m IN g.model_mapping IF m.target <> ''] AS rules,
           coalesce(
               CASE g.billing_model_source WHEN 'requested' THEN model WHEN 'upstream' THEN nullif(upstream_model, '') END,
               [m.target FOR m IN rules IF m.pattern NOT LIKE '%*' AND lower(m.pattern) = lower(model)][1],
               [m.target FOR m IN rules IF m.pattern LIKE '%*' AND starts_with(lower(model), lower(m.pattern)[:-2])][1],
               model) AS name
    FROM {{distinct_events}} e JOIN service_groups g ON g.id = e.group_id AND g.channel_id IS NOT NULL
)
SELECT group_id, name AS billing_model, rung IS NOT NULL AS in_catalog, count(*) AS requests,
       max(created_at) AS last_seen_at
FROM named ANTI JOIN {{channel_cards_by_name}} USING (group_id, name) LEFT JOIN {{catalog_cards_by_name}} USING (name)
GROUP BY ALL
