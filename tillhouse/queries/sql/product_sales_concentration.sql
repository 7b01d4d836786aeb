-- All products ranked by sales with their cumulative share, which shows how few carry the business.
WITH totals AS (
    SELECT product_id, sum(total_value)::DECIMAL(22,2) AS total_sales
    FROM {{stored_sales}} WHERE product_id IS NOT NULL AND total_value > 0 GROUP BY product_id
)
SELECT product_id, row_number() OVER best_first AS position, total_sales,
       (sum(total_sales) OVER best_first)::DECIMAL(22,2) AS cumulative_sales,
       cumulative_sales::DOUBLE / (sum(total_sales) OVER ())::DOUBLE AS cumulative_share
FROM totals WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
