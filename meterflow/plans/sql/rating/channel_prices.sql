WITH tiered AS (
    SELECT event_id, ch.card, cat.card AS listed, priced, coalesce(list_count(priced), 0) > 0 AS has_tiers,
           list_position([i.min_tokens < context AND context <= coalesce(i.max_tokens, context) FOR i IN priced], true) AS tier
    FROM {{distinct_events}} e JOIN {{channel_cards_by_name}} ch ON ch.group_id = e.group_id AND ch.name = model
    LEFT JOIN {{catalog_cards_by_name}} cat ON cat.name = model
)
SELECT event_id, card.id AS card_id, card.billing_mode, tier,
       coalesce(CASE WHEN tier > 0 THEN priced[tier].input_price WHEN has_tiers THEN listed.input_price
                     ELSE coalesce(card.input_price, listed.input_price) END, 0)::DECIMAL(20,12)
           AS input_price,
       coalesce(CASE WHEN tier > 0 THEN priced[tier].output_price WHEN has_tiers THEN listed.output_price
                     ELSE coalesce(card.output_price, listed.output_price) END, 0)::DECIMAL(20,12)
           AS output_price,
       coalesce(CASE WHEN tier > 0 THEN priced[tier].cache_write_price WHEN has_tiers THEN listed.cache_write_price
                     ELSE coalesce(card.cache_write_price, listed.cache_write_price) END, 0)::DECIMAL(20,12)
           AS cache_write_price,
       coalesce(CASE WHEN tier > 0 THEN priced[tier].cache_read_price WHEN has_tiers THEN listed.cache_read_price
                     ELSE coalesce(card.cache_read_price, listed.cache_read_price) END, 0)::DECIMAL(20,12)
           AS cache_read_price,
       coalesce(CASE WHEN tier > 0 THEN NULL WHEN has_tiers THEN listed.image_output_price
                     ELSE coalesce(card.image_output_price, listed.image_output_price) END, 0)::DECIMAL(20,12)
           AS image_output_price
FROM tiered
