WITH priced AS (
    SELECT event_id, size_tier, image_count, if(card.per_request_price > 0, card.per_request_price, 0.134) AS base,
           CASE size_tier WHEN '1K' THEN coalesce(image_price_1k, base) WHEN '2K' THEN coalesce(image_price_2k, base * 1.5)
                          ELSE coalesce(image_price_4k, base * 2) END AS price,
           greatest(if(image_rate_independent, image_rate_multiplier, coalesce(
               [o.rate_multiplier FOR o IN group_overrides IF o.group_id = e.group_id AND o.rate_multiplier IS NOT NULL][1],
               g.rate_multiplier, 1)), 0)::DECIMAL(10,4) AS multiplier
    FROM {{distinct_events}} e LEFT JOIN service_groups g ON g.id = e.group_id LEFT JOIN users u ON u.id = user_id
    LEFT JOIN {{catalog_cards_by_name}} cat ON cat.name = model
    WHERE image_count > 0
)
SELECT event_id, size_tier, round(price, 12)::DECIMAL(20,12) AS unit_price, multiplier,
       round(price * image_count, 10)::DECIMAL(20,10) AS total_cost, round(total_cost * multiplier, 10)::DECIMAL(20,10) AS actual_cost
FROM priced
