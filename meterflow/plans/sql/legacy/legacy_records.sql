-- The last line of every feed and integer id, as a JSON document.
SELECT feed, (doc ->> '$.id')::BIGINT AS id, arg_max(doc, line_id) AS doc
FROM (SELECT *, if(json_valid(line), line, '{}') AS doc FROM import_lines)
WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1, 2
