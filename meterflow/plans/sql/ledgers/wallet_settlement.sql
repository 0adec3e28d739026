SELECT l.id, if(billing_type = 1 AND subscription_id IS NOT NULL, 'subscription', 'wallet') AS payer,
       if(payer = 'wallet', user_id, subscription_id) AS payer_id,
       (sum(actual_cost) OVER (PARTITION BY payer, payer_id ORDER BY l.created_at, l.id))::DECIMAL(30,10) AS spent,
       if(payer = 'wallet', balance - spent, NULL)::DECIMAL(30,10) AS balance_after
FROM usage_logs l JOIN users u ON u.id = user_id WHERE actual_cost > 0
