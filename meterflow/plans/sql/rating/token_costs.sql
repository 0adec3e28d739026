WITH listed AS (SELECT e.*, unnest(card) FROM {{distinct_events}} e JOIN {{catalog_cards_by_name}} ON name = model),
priced AS (SELECT COLUMNS(lambda c: c NOT LIKE '%_price'), coalesce(COLUMNS('_price$'), 0) FROM listed),
adjusted AS (
    SELECT *, coalesce(long_context_threshold > 0 AND context > long_context_threshold, false) AS long,
           CASE WHEN service = 'flex' THEN 0.5
                WHEN service = 'priority' AND priority_input_price <= 0 AND priority_output_price <= 0
                     AND priority_cache_read_price <= 0 THEN 2.0 ELSE 1.0 END AS factor,
           if(service = 'priority' AND priority_input_price > 0, priority_input_price, input_price) * if(long, 2, 1) AS p_in,
           if(service = 'priority' AND priority_output_price > 0, priority_output_price, output_price) * if(long, 1.5, 1.0) AS p_out,
           if(service = 'priority' AND priority_cache_read_price > 0, priority_cache_read_price, cache_read_price) AS p_read
    FROM priced
),
exact AS (
    SELECT event_id, factor * p_in * input_tokens AS input_cost,
           factor * p_out * greatest(output_tokens::BIGINT - image_output_tokens, 0) AS output_cost,
           factor * if(image_output_price = 0, p_out, image_output_price) * image_output_tokens AS image_cost,
           factor * if(cache_write_1h_price > cache_write_price AND (cache_creation_5m_tokens <> 0 OR cache_creation_1h_tokens <> 0),
                       cache_write_price * cache_creation_5m_tokens + cache_write_1h_price * cache_creation_1h_tokens,
                       cache_write_price * cache_creation_tokens) AS cache_write_cost,
           factor * p_read * cache_read_tokens AS cache_read_cost,
           input_cost + output_cost + image_cost + cache_write_cost + cache_read_cost AS total_cost
    FROM adjusted
)
SELECT event_id, round(COLUMNS('_cost$'), 10)::DECIMAL(20,10) FROM exact
