WITH mentions AS (
    SELECT feed, doc, trim(unnest(string_split(coalesce(nullif(doc ->> 'group', ''), 'default'), ',')), ' ') AS name
    FROM {{legacy_records}} WHERE feed IN ('legacy_users', 'legacy_tokens', 'legacy_channels')
),
winners AS (
    SELECT name, CASE WHEN (doc ->> 'type') = '14' THEN 'aster' WHEN (doc ->> 'type') IN ('24', '41') THEN 'cirro'
                      ELSE 'borea' END AS choice, count(*) AS n
    FROM mentions WHERE feed = 'legacy_channels' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, min(coalesce((doc ->> 'priority')::INT, 50)), choice) = 1
)
SELECT DISTINCT name, coalesce(choice, 'borea') AS platform, coalesce(n, 0) AS votes
FROM mentions LEFT JOIN winners USING (name) WHERE name <> ''
