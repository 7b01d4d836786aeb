-- The five best sellers of each region and month.
WITH totals AS (
    SELECT region, strftime(date_std, '%Y-%m') AS month, product_id, product_name,
           sum(total_value)::DECIMAL(22,2) AS total_sales
    FROM {{stored_sales}} WHERE product_id IS NOT NULL AND date_std IS NOT NULL AND total_value IS NOT NULL GROUP BY ALL
)
SELECT region, month,
       row_number() OVER (PARTITION BY region, month ORDER BY total_sales DESC, product_id)::INT AS position,
       product_id, product_name, total_sales
FROM totals QUALIFY position <= 5
