-- Runs of transaction numbers that were neither stored nor delivered, a sign of lost records.
WITH numbers AS (
    SELECT DISTINCT transaction_id[2:]::BIGINT AS number
    FROM (SELECT transaction_id FROM star_transactions UNION ALL SELECT transaction_id FROM sale_feed)
    WHERE regexp_full_match(transaction_id, 'T\d{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS gap_start, number - 1 AS gap_end, gap_end - gap_start + 1 AS missing
FROM numbers QUALIFY missing > 0
