-- A copy of the stored star after the feed's new sales, customers and products have been added to it.
WITH transactions AS (
    SELECT *, false AS is_new FROM star_transactions UNION ALL SELECT *, true FROM {{fact_rows appended_records}}
), products AS (
    FROM star_products UNION ALL FROM {{latest_products appended_records}} ANTI JOIN star_products USING (product_id)
), customers AS (
    FROM star_customers UNION SELECT customer_id FROM transactions WHERE is_new
)
SELECT t.* EXCLUDE (is_new), p.product_name, p.category, p.price,
       (t.customer_id IN (FROM customers)) IS TRUE AS customer_known, is_new
FROM transactions t LEFT JOIN products p USING (product_id)
