-- One row per product of the source, with the last non-null value of each attribute.
SELECT product_id,
       last(product_name ORDER BY arrival) FILTER (product_name IS NOT NULL) AS product_name,
       last(category ORDER BY arrival) FILTER (category IS NOT NULL) AS category,
       last(price ORDER BY arrival) FILTER (price IS NOT NULL) AS price
FROM {{source}} WHERE product_id IS NOT NULL GROUP BY product_id
