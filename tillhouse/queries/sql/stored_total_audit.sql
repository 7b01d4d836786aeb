-- For each product, how far the stored totals are from quantity times its one list price.
WITH compared_sales AS (
    SELECT product_id, abs(total_value) AS stored_value, abs(quantity::DECIMAL(20,0) * price) AS list_value
    FROM {{stored_sales}} WHERE quantity IS NOT NULL AND total_value IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, count(*) AS compared, count(*) FILTER (stored_value <> list_value) AS mismatches,
       sum(stored_value)::DECIMAL(32,2) AS stored_total, sum(list_value)::DECIMAL(32,2) AS list_total,
       max(abs(stored_value - list_value))::DECIMAL(32,2) AS largest_gap
FROM compared_sales GROUP BY product_id
