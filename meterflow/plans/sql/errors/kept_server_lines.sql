-- The server log lines worth storing, with their message as it was written.
WITH documents AS (SELECT line_id, if(json_valid(line), line, '{}') AS doc FROM import_lines WHERE feed = 'server_log'),
texts AS (
    SELECT line_id, trim(doc ->> '$.time', ' ') AS written_time,
           [if(json_type(doc, path) = 'VARCHAR', trim(json_extract_string(doc, path), ' '), '')
            FOR path IN ['$.level', '$.fields.component', '$.component', '$.message',
                         '$.fields.request_id', '$.fields.platform', '$.fields.model']] AS t,
           [nullif(try_cast(regexp_extract(json_extract_string(doc, path), '^ *([0-9]+) *$', 1) AS BIGINT), 0)
            FOR path IN ['$.fields.user_id', '$.fields.account_id']] AS ids
    FROM documents
)
SELECT line_id, try_cast(written_time AS TIMESTAMPTZ) AS created_at, lower(t[1]) AS level,
       coalesce(nullif(t[2], ''), nullif(t[3], ''), 'app') AS component, t[4] AS message, nullif(t[5], '') AS request_id,
       ids[1] AS user_id, ids[2] AS account_id, nullif(t[6], '') AS platform, nullif(t[7], '') AS model
FROM texts
WHERE regexp_full_match(written_time, '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)') AND created_at IS NOT NULL
  AND (level IN ('warn', 'warning', 'error', 'fatal', 'panic', 'dpanic') OR regexp_matches(component, '(?i)http\.access|audit'))
