-- The feed's records with the reason, if any, for which a load refuses them.
SELECT *,
       coalesce(fault, CASE WHEN arrival > min(arrival) OVER (PARTITION BY transaction_id, fault)
                            THEN 'duplicate_id' END) AS reason
FROM {{typed_records feed_records}}
