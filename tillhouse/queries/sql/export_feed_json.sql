-- The feed after a trip through nested JSON files, from which it returns without loss.
SELECT record_id, transaction_id, customer_id, product.id AS product_id, product.name AS product_name,
       product.category AS category, product.price AS price, quantity, date, region, product IS NOT NULL AS has_product
FROM sale_feed
