-- A copy of the product table with the feed's latest names, categories and prices, with each row's action.
WITH merged AS (
    SELECT product_id, coalesce(f.product_name, s.product_name) AS product_name,
           coalesce(f.category, s.category) AS category, coalesce(f.price, s.price) AS price
    FROM star_products s
    FULL JOIN {{latest_products storable_records advanced_records feed_records}} f USING (product_id)
)
SELECT m.*,
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN (m.product_name, m.category, m.price) IS DISTINCT FROM (s.product_name, s.category, s.price)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN star_products s ON m.product_id = s.product_id
