-- One row per event, with its context length, service tier and image size tier.
SELECT DISTINCT *, input_tokens::BIGINT + cache_read_tokens AS context, coalesce(lower(trim(service_tier, ' ')), '') AS service,
       lower(trim(image_size, ' ')) AS written_size,
       CASE WHEN written_size IN ('1k', '2k', '4k') THEN upper(written_size)
            WHEN written_size = '1024x1024' THEN '1K' WHEN written_size = '2048x2048' THEN '2K'
            WHEN regexp_full_match(written_size, '[0-9]+x[0-9]+') AND try_cast(split_part(written_size, 'x', 1) AS DOUBLE)
                 * try_cast(split_part(written_size, 'x', 2) AS DOUBLE) > 3686400 THEN '4K'
            ELSE '2K' END AS size_tier
FROM usage_events
