-- The raw feed, flattened and numbered in order of arrival.
SELECT record_id, batch_id, received_at, transaction_id, customer_id,
       product.id AS product_id, product.name AS product_name, product.category AS category,
       product.price AS price_text, quantity AS raw_quantity, date, region,
       row_number() OVER (ORDER BY received_at, record_id) AS arrival
FROM sale_feed
