-- The accepted records of the feed whose id is not stored yet.
SELECT * FROM {{accepted_records advanced_records feed_records}} ANTI JOIN star_transactions USING (transaction_id)
