WITH based AS (
    SELECT id, doc, (doc ->> 'created_at')::BIGINT AS seconds, coalesce(
               nullif(lower(trim(doc ->> 'email', ' ')), ''),
               nullif(lower(regexp_replace(trim(doc ->> 'username', ' '), '[^A-Za-z0-9._%+-]+', '_', 'g')), '') || '@legacy.invalid',
               'legacy-user-' || id || '@legacy.invalid') AS base
    FROM {{legacy_records}} WHERE feed = 'legacy_users'
)
SELECT id, left(if(count(*) OVER (PARTITION BY base) > 1, regexp_replace(base, '@', '+' || id || '@'), base), 255) AS email,
       if((doc ->> 'role')::BIGINT >= 10, 'admin', 'user') AS role, if((doc ->> 'status') = '1', 'active', 'disabled') AS status,
       (coalesce((doc ->> 'quota')::BIGINT, 0) * 0.000002)::DECIMAL(20,8) AS balance,
       if(seconds > 0, to_timestamp(seconds), TIMESTAMPTZ '2025-01-10 12:00:00+00') AS created_at
FROM based
