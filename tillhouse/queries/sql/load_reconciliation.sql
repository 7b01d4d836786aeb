-- For each delivery, how many records an append to the stored star loads, refuses or finds stored already.
WITH outcomes AS (
    SELECT batch_id, signed_total,
           coalesce(reason,
                    if(transaction_id IN (SELECT transaction_id FROM star_transactions), 'stored', 'loaded')) AS outcome
    FROM {{judged_records}}
)
SELECT batch_id, count(*) AS records,
       count(*) FILTER (outcome = 'missing_id') AS missing_id,
       count(*) FILTER (outcome = 'too_long') AS too_long,
       count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
       count(*) FILTER (outcome = 'duplicate_id') AS duplicate_id,
       count(*) FILTER (outcome = 'stored') AS already_stored,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       coalesce(sum(round(signed_total, 2)) FILTER (outcome = 'loaded'), 0)::DECIMAL(22,2) AS loaded_total
FROM outcomes GROUP BY batch_id
