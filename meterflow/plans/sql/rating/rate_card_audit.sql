WITH cards AS (FROM rate_cards WHERE kind = 'channel'),
tiers AS (
    SELECT *, lead(min_tokens) OVER w AS next_min, lead(n) OVER w IS NOT NULL AS has_next
    FROM (SELECT id, unnest(intervals, recursive := true), generate_subscripts(intervals, 1) AS n FROM cards)
    WINDOW w AS (PARTITION BY id ORDER BY min_tokens NULLS FIRST, n)
),
entries AS (SELECT id, channel_id, platform, lower(unnest(models)) AS entry, generate_subscripts(models, 1) AS n FROM cards),
problems AS (
    SELECT id, 'negative_price' AS problem FROM cards WHERE least(*COLUMNS('_price$')) < 0
    UNION SELECT id, 'negative_price' FROM tiers WHERE least(*COLUMNS('_price$')) < 0
    UNION SELECT id, 'bad_bounds' FROM tiers WHERE min_tokens < 0 OR max_tokens <= min_tokens
    UNION SELECT id, 'overlap' FROM tiers WHERE max_tokens > next_min
    UNION SELECT id, 'open_tier_not_last' FROM tiers WHERE max_tokens IS NULL AND has_next
    UNION SELECT a.id, 'pattern_conflict'
          FROM entries a JOIN entries b ON if(a.id = b.id, a.n <> b.n, a.channel_id = b.channel_id AND a.platform = b.platform)
          WHERE a.entry = b.entry OR (a.entry LIKE '%*' AND starts_with(b.entry, a.entry[:-2]))
             OR (b.entry LIKE '%*' AND starts_with(a.entry, b.entry[:-2]))
)
SELECT id AS card_id, problem, channel_id FROM problems JOIN cards USING (id)
