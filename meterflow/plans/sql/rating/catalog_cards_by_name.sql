-- The catalog card, if any, of every model name that an event has or can be mapped to.
WITH names AS (
    SELECT model FROM usage_events UNION SELECT upstream_model FROM usage_events
    UNION SELECT unnest(model_mapping).target FROM service_groups
),
entries AS (SELECT id, lower(unnest(models)) AS entry FROM rate_cards WHERE kind = 'catalog'),
tried AS (
    SELECT model, id, regexp_extract(lower(trim(model, ' ')), '[^/]*$') AS short,
           [coalesce(array_to_string([p FOR p IN string_split(n, '-') IF NOT regexp_matches(p, '^[0-9]{8}$|:')], '-'), '')
            FOR n IN [short, entry]] AS bases,
           CASE WHEN entry = lower(trim(model, ' ')) THEN 1 WHEN entry = short THEN 2
                WHEN entry = replace(short, '-4-5-', '-4.5-') THEN 3 WHEN bases[1] = bases[2] THEN 4 END AS step
    FROM names JOIN entries ON entry IS NOT NULL AND model IS NOT NULL
)
SELECT model AS name, ['exact', 'path', 'respelled', 'base'][step] AS rung, c AS card
FROM tried JOIN rate_cards c USING (id) WHERE step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model ORDER BY step, id) = 1
