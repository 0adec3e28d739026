WITH records AS {{legacy_records}},
tokens AS (
    SELECT id, doc, (doc ->> 'user_id')::BIGINT AS user_id, (doc ->> 'expired_time')::BIGINT AS seconds,
           coalesce((doc ->> 'remain_quota')::BIGINT, 0) AS unused, coalesce((doc ->> 'used_quota')::BIGINT, 0) AS used
    FROM records WHERE feed = 'legacy_tokens' AND (doc ->> 'key') <> ''
)
SELECT id, user_id, coalesce(nullif(left(doc ->> 'name', 100), ''), 'legacy-key-' || id) AS name,
       coalesce(nullif(trim(split_part(doc ->> 'group', ',', 1), ' '), ''), 'default') AS group_name,
       CASE doc ->> 'status' WHEN '1' THEN 'active' WHEN '3' THEN 'expired' ELSE 'disabled' END AS status,
       (if((doc ->> 'unlimited_quota') = 'true', 0, greatest(unused + used, 0)) * 0.000002)::DECIMAL(20,8) AS quota,
       (greatest(used, 0) * 0.000002)::DECIMAL(20,8) AS quota_used, if(seconds > 0, to_timestamp(seconds), NULL) AS expires_at,
       regexp_extract_all(coalesce(doc ->> 'allow_ips', ''), '[^,\s]+') AS ip_whitelist
FROM tokens WHERE user_id IN (SELECT id FROM records WHERE feed = 'legacy_users')
