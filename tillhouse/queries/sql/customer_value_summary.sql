-- Each stored customer's sales, range of products, first and last day and main region.
WITH main_regions AS (
    SELECT customer_id, region AS main_region FROM star_transactions WHERE region IS NOT NULL
    GROUP BY customer_id, region
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, region) = 1
)
SELECT customer_id, count(transaction_id) AS transactions, count(DISTINCT product_id) AS products,
       coalesce(sum(total_value), 0)::DECIMAL(22,2) AS total_sales,
       min(date_std) AS first_day, max(date_std) AS last_day, main_region
FROM star_customers LEFT JOIN star_transactions USING (customer_id) LEFT JOIN main_regions USING (customer_id)
GROUP BY customer_id, main_region
