-- The id with which new records continue the feed's sequence.
SELECT max(CASE WHEN regexp_full_match(transaction_id, 'T\d{1,18}') THEN transaction_id[2:]::BIGINT END) AS last_number,
       coalesce(last_number + 1, if(bool_or(transaction_id LIKE 'T%'), 6, 1)) AS next_number,
       printf('T%03d', next_number) AS next_id
FROM sale_feed
