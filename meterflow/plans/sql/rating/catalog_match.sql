SELECT model, coalesce(rung, 'none') AS rung, card.id AS card_id, count(DISTINCT event_id) AS requests
FROM usage_events LEFT JOIN {{catalog_cards_by_name}} ON name = model GROUP BY 1, 2, 3
