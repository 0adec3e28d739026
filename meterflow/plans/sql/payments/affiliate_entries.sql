-- The entries of all affiliate ledgers, with their owner.
SELECT id AS owner_id, unnest(affiliate_ledger, recursive := true) FROM users
