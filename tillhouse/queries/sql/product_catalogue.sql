-- The products that new records are drawn from: the feed's distinct ones and the extra ones.
SELECT DISTINCT 'feed' AS origin, product.id AS product_id, product.name AS product_name,
       product.category AS category, product.price AS price
FROM sale_feed WHERE product IS NOT NULL
UNION ALL
SELECT 'extra', product_id, product_name, category, price::VARCHAR FROM extra_products
