WITH listed AS {{catalog_cards_by_name}},
offered AS {{channel_cards_by_name}},
preferred AS (
    SELECT e.*, CASE WHEN billing_model_source = 'requested' THEN e.model
                     WHEN billing_model_source = 'upstream' AND upstream_model <> '' THEN upstream_model
                     ELSE mapped_model END AS first_choice
    FROM {{distinct_events}} e LEFT JOIN service_groups g ON g.id = e.group_id
    JOIN {{model_mapping}} m ON m.group_id = coalesce(e.group_id, 0) AND m.account_id = e.account_id AND m.model = e.model
),
chosen AS (
    SELECT p.*, if(l.name IS NULL AND o.name IS NULL AND upstream_model <> '', upstream_model, first_choice) AS billing_model
    FROM preferred p LEFT JOIN listed l ON l.name = first_choice
    LEFT JOIN offered o ON o.group_id = p.group_id AND o.name = first_choice
),
carded AS (
    SELECT c.*, o.card AS ch, l.card AS cat, priced, coalesce(list_count(priced), 0) > 0 AS has_tiers,
           [i FOR i IN priced IF i.min_tokens < context AND context <= coalesce(i.max_tokens, context)][1] AS tier,
           if(has_tiers, NULL, o.card) AS flat, if(tier IS NULL, l.card, NULL) AS base
    FROM chosen c LEFT JOIN listed l ON l.name = billing_model
    LEFT JOIN offered o ON o.group_id = c.group_id AND o.name = billing_model
),
overlaid AS (
    SELECT *, coalesce(tier.input_price, flat.input_price, base.input_price, 0) AS p_in,
           coalesce(tier.input_price, flat.input_price, base.priority_input_price, 0) AS fast_in,
           coalesce(tier.output_price, flat.output_price, base.output_price, 0) AS p_out,
           coalesce(tier.output_price, flat.output_price, base.priority_output_price, 0) AS fast_out,
           coalesce(tier.cache_read_price, flat.cache_read_price, base.cache_read_price, 0) AS p_read,
           coalesce(tier.cache_read_price, flat.cache_read_price, base.priority_cache_read_price, 0) AS fast_read,
           coalesce(tier.cache_write_price, flat.cache_write_price, base.cache_write_price, 0) AS p_write,
           coalesce(tier.cache_write_price, flat.cache_write_price, base.cache_write_1h_price, 0) AS p_hour,
           coalesce(flat.image_output_price, base.image_output_price, 0) AS p_image,
           NOT has_tiers AND cat.long_context_threshold > 0 AND context > cat.long_context_threshold AS long,
           if(service = 'priority' AND fast_out > 0, fast_out, p_out) * if(long, 1.5, 1.0) AS paid_out,
           if(cat.per_request_price > 0, cat.per_request_price, 0.134) AS per_image
    FROM carded
)
SELECT event_id, billing_model,
       CASE WHEN ch.billing_mode IN ('per_request', 'image') THEN 'per_request' WHEN image_count > 0 THEN 'image'
            WHEN ch.id IS NOT NULL THEN 'channel' WHEN cat.id IS NOT NULL THEN 'catalog' ELSE 'unpriced' END AS price_source,
       greatest(if(price_source = 'image' AND image_rate_independent, image_rate_multiplier, coalesce(
           [o.rate_multiplier FOR o IN group_overrides IF o.group_id = e.group_id AND o.rate_multiplier IS NOT NULL][1],
           g.rate_multiplier, 1)), 0)::DECIMAL(10,4) AS multiplier,
       round(CASE price_source
           WHEN 'per_request' THEN greatest(image_count, 1) * coalesce(
               nullif([i.per_request_price FOR i IN priced
                       IF i.per_request_price IS NOT NULL AND i.tier_label = image_size AND image_size <> ''][1], 0),
               nullif(tier.per_request_price, 0), ch.per_request_price, 0)::DECIMAL(24,14)
           WHEN 'image' THEN image_count * CASE size_tier WHEN '1K' THEN coalesce(image_price_1k, per_image)
                                                          WHEN '2K' THEN coalesce(image_price_2k, per_image * 1.5)
                                                          ELSE coalesce(image_price_4k, per_image * 2) END::DECIMAL(24,14)
           ELSE CASE WHEN service = 'flex' THEN 0.5
                     WHEN service = 'priority' AND greatest(fast_in, fast_out, fast_read) <= 0 THEN 2.0 ELSE 1.0 END * (
               input_tokens * if(service = 'priority' AND fast_in > 0, fast_in, p_in) * if(long, 2.0, 1.0)
               + greatest(output_tokens - image_output_tokens, 0) * paid_out
               + image_output_tokens * if(p_image = 0, paid_out, p_image)
               + cache_read_tokens * if(service = 'priority' AND fast_read > 0, fast_read, p_read)
               + if(p_hour > p_write AND (cache_creation_5m_tokens <> 0 OR cache_creation_1h_tokens <> 0),
                    cache_creation_5m_tokens * p_write + cache_creation_1h_tokens * p_hour, cache_creation_tokens * p_write))
       END, 10)::DECIMAL(20,10) AS total_cost,
       round(total_cost * multiplier, 10)::DECIMAL(20,10) AS actual_cost
FROM overlaid e LEFT JOIN service_groups g ON g.id = e.group_id LEFT JOIN users u ON u.id = user_id
