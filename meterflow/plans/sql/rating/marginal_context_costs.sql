WITH listed AS (
    SELECT event_id, greatest(cache_read_tokens - 200000, 0)::BIGINT AS extra_cache_tokens,
           context - 200000 - extra_cache_tokens AS extra_input_tokens,
           coalesce(card.input_price, 0) AS p_in, coalesce(card.cache_read_price, 0) AS p_read,
           input_tokens * p_in + cache_read_tokens * p_read + output_tokens * coalesce(card.output_price, 0)
               + cache_creation_tokens * coalesce(card.cache_write_price, 0) AS cost
    FROM {{distinct_events}} JOIN {{catalog_cards_by_name}} ON name = model WHERE context > 200000
)
SELECT event_id, extra_input_tokens, extra_cache_tokens, round(cost, 10)::DECIMAL(20,10) AS total_cost,
       round(cost + extra_input_tokens * p_in + extra_cache_tokens * p_read, 10)::DECIMAL(20,10) AS actual_cost
FROM listed
