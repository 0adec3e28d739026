SELECT u.id AS user_id, (SELECT count(*) FROM users i WHERE i.inviter_id = u.id) AS invitees,
       count(DISTINCT source_user_id) FILTER (action = 'accrue') AS rebated_invitees,
       coalesce(sum(amount) FILTER (action = 'accrue'), 0)::DECIMAL(30,8) AS earned,
       coalesce(sum(amount) FILTER (action = 'accrue' AND frozen_until > TIMESTAMPTZ '2025-01-10 12:00:00+00'), 0)::DECIMAL(30,8)
           AS frozen,
       coalesce(sum(amount) FILTER (action = 'transfer'), 0)::DECIMAL(30,8) AS transferred,
       (earned - frozen - transferred)::DECIMAL(30,8) AS available
FROM users u LEFT JOIN {{affiliate_entries}} ON owner_id = u.id
WHERE owner_id IS NOT NULL OR u.id IN (SELECT inviter_id FROM users) GROUP BY u.id
