-- The records that a load would refuse, each with its reason, as written to the quarantine table.
SELECT record_id, transaction_id, reason FROM {{judged_records}} WHERE reason IS NOT NULL
