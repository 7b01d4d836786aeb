-- The stored transactions whose customer or product is not in its dimension.
SELECT transaction_id, 'customer_id' AS key_column, customer_id AS key_value, total_value
FROM star_transactions ANTI JOIN star_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT transaction_id, 'product_id', product_id, total_value
FROM star_transactions ANTI JOIN star_products USING (product_id) WHERE product_id IS NOT NULL
