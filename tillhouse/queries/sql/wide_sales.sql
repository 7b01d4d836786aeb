-- The wide table as a migration sees it, numbered from the oldest sale.
SELECT * REPLACE (coalesce(customer_id, 'Unknown') AS customer_id), NULL AS has_suspicious_values,
       row_number() OVER (ORDER BY date_std NULLS FIRST, transaction_id) AS arrival
FROM sales_wide
