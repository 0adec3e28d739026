WITH offered AS (
    SELECT event_id, card.id AS card_id, greatest(image_count, 1) AS units, card.per_request_price AS by_default,
           nullif([i.per_request_price FOR i IN priced
                   IF i.per_request_price IS NOT NULL AND i.tier_label = image_size AND image_size <> ''][1], 0) AS by_label,
           nullif([i.per_request_price FOR i IN priced
                   IF i.min_tokens < context AND context <= coalesce(i.max_tokens, context)][1], 0) AS by_tier
    FROM {{distinct_events}} e JOIN {{channel_cards_by_name}} ch ON ch.group_id = e.group_id AND ch.name = model
    WHERE card.billing_mode IN ('per_request', 'image')
)
SELECT event_id, card_id, CASE WHEN by_label IS NOT NULL THEN 'label' WHEN by_tier IS NOT NULL THEN 'tier' ELSE 'default' END AS basis,
       coalesce(by_label, by_tier, by_default, 0)::DECIMAL(20,12) AS unit_price, units,
       round(unit_price * units, 10)::DECIMAL(20,10) AS total_cost
FROM offered
