-- The stored monthly summary before and after the feed's new, late and corrected sales.
WITH both_states AS (
    SELECT date_std, total_value, false AS merged FROM star_transactions
    UNION ALL
    SELECT date_std, total_value, true FROM {{upsert_transactions}}
)
SELECT strftime(date_std, '%Y-%m') AS month,
       count(*) FILTER (NOT merged) AS transactions_before, count(*) FILTER (merged) AS transactions_after,
       coalesce(sum(total_value) FILTER (NOT merged), 0)::DECIMAL(22,2) AS sales_before,
       coalesce(sum(total_value) FILTER (merged), 0)::DECIMAL(22,2) AS sales_after,
       transactions_before > 0
           AND (transactions_before <> transactions_after OR sales_before <> sales_after) AS restated
FROM both_states WHERE date_std IS NOT NULL GROUP BY month
