-- The channel card, if any, of every group for every model name that an event has or can be mapped to.
WITH names AS (
    SELECT model FROM usage_events UNION SELECT upstream_model FROM usage_events
    UNION SELECT unnest(model_mapping).target FROM service_groups
),
entries AS (
    SELECT g.id AS group_id, c AS card, lower(unnest(models)) AS entry
    FROM service_groups g JOIN rate_cards c ON c.kind = 'channel' AND c.channel_id = g.channel_id AND c.platform = g.platform
)
SELECT group_id, model AS name, card,
       [if(coalesce(i.input_price, i.output_price, i.cache_write_price, i.cache_read_price, i.per_request_price) IS NULL, NULL, i)
        FOR i IN card.intervals] AS priced
FROM entries JOIN names ON if(entry LIKE '%*', starts_with(lower(model), entry[:-2]), lower(model) = entry)
QUALIFY row_number() OVER (PARTITION BY group_id, model ORDER BY entry LIKE '%*', card.id) = 1
