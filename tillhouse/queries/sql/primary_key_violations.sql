-- The transaction and product keys that would break if the feed were loaded as it is.
SELECT 'transactions' AS table_name, transaction_id AS key_value,
       if(transaction_id IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS staged_rows
FROM sale_feed GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'products', product_id, 'repeated_key', count(*)
FROM {{product_dimension_versions}} GROUP BY product_id HAVING count(*) > 1
