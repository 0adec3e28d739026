WITH credits AS {{legacy_credits_import}},
results (feed, imported, control) AS (
    SELECT 'legacy_users', count(*), sum(balance)::DECIMAL(30,10) FROM {{legacy_users_import}}
    UNION ALL SELECT 'legacy_tokens', count(*), sum(quota)::DECIMAL(30,10) FROM {{legacy_keys_import}}
    UNION ALL SELECT 'legacy_channels', count(*), NULL FROM {{legacy_accounts_import}}
    UNION ALL SELECT 'legacy_logs', count(*), sum(cost)::DECIMAL(30,10) FROM {{legacy_usage_import}}
    UNION ALL SELECT 'legacy_top_ups', count(*), sum(amount)::DECIMAL(30,10) FROM credits WHERE kind = 'order'
    UNION ALL SELECT 'legacy_redemptions', count(*), sum(amount)::DECIMAL(30,10) FROM credits WHERE kind = 'code'
),
identified AS (
    SELECT feed, line_id, if(json_valid(line), line, '{}') AS doc,
           if(json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT'), doc ->> '$.id', NULL) AS id
    FROM import_lines
)
SELECT feed, count(line_id) AS lines, count(line_id) - count(id) AS bad_lines, count(DISTINCT id) AS records, imported,
       count(DISTINCT id) - imported AS skipped, coalesce(control, 0) AS control_total
FROM results LEFT JOIN identified USING (feed) GROUP BY feed, imported, control
