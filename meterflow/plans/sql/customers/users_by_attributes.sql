SELECT id AS user_id, email,
       [a.value FOR a IN attributes IF a.name = 'company' AND a.value ILIKE '%lab%'][1] AS company,
       [a.value FOR a IN attributes IF a.name = 'team' AND a.value ILIKE '%data%'][1] AS team
FROM users
WHERE deleted_at IS NULL AND status = 'active' AND (email ILIKE '%example%' OR username ILIKE '%example%')
  AND company IS NOT NULL AND team IS NOT NULL
