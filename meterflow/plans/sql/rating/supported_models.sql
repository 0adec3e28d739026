WITH channelled AS (FROM service_groups WHERE channel_id IS NOT NULL AND deleted_at IS NULL),
listed AS (
    SELECT g.id AS group_id, c.id, lower(unnest(models)) AS model
    FROM channelled g JOIN rate_cards c ON c.kind = 'channel' AND c.channel_id = g.channel_id AND c.platform = g.platform
),
names AS (SELECT group_id, model FROM listed UNION SELECT id, lower(unnest(model_mapping).pattern) FROM channelled),
targeted AS (
    SELECT group_id, model, [lower(m.target) FOR m IN model_mapping IF lower(m.pattern) = model][1] AS target
    FROM names JOIN channelled ON id = group_id WHERE model NOT LIKE '%*'
)
SELECT group_id, model,
       (SELECT min(id) FROM listed l
        WHERE l.group_id = t.group_id AND l.model = if(target <> '' AND target NOT LIKE '%*', target, t.model)) AS card_id,
       (SELECT count(*) FROM usage_logs u WHERE u.group_id = t.group_id AND lower(u.model) = t.model) AS requests
FROM targeted t
