WITH records AS {{legacy_records}}
SELECT 'order' AS kind, id, coalesce((doc ->> 'user_id')::BIGINT, 0) AS user_id,
       coalesce(nullif(doc ->> 'trade_no', ''), 'legacy-topup-' || id) AS reference,
       round(coalesce(if((doc ->> 'money')::DOUBLE > 0, doc ->> 'money', doc ->> 'amount'), '0')::DECIMAL(38,18), 2)::DECIMAL(20,8)
           AS amount,
       CASE doc ->> 'status' WHEN 'success' THEN 'COMPLETED' WHEN 'pending' THEN 'PENDING' WHEN 'expired' THEN 'EXPIRED'
                             ELSE 'FAILED' END AS status,
       if(status = 'COMPLETED', to_timestamp(nullif(greatest((doc ->> 'complete_time')::BIGINT, 0), 0)), NULL) AS settled_at
FROM records WHERE feed = 'legacy_top_ups' AND user_id IN (SELECT id FROM records WHERE feed = 'legacy_users')
UNION ALL
SELECT 'code', id, nullif((doc ->> 'used_user_id')::BIGINT, 0), doc ->> 'key',
       (coalesce((doc ->> 'quota')::BIGINT, 0) * 0.000002)::DECIMAL(20,8),
       CASE doc ->> 'status'
           WHEN '1' THEN if((doc ->> 'expired_time')::BIGINT BETWEEN 1 AND epoch(TIMESTAMP '2025-01-10 11:59:59'), 'expired', 'unused')
           WHEN '3' THEN 'used' ELSE 'disabled' END,
       to_timestamp(nullif(greatest((doc ->> 'redeemed_time')::BIGINT, 0), 0))
FROM records WHERE feed = 'legacy_redemptions' AND (doc ->> 'key') <> ''
