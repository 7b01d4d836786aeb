-- A new star loaded from the feed in committed batches by two runs, the first of which stops after one batch.
SELECT * FROM {{loaded_star accepted_records advanced_records feed_records}}
