-- The source's sales as a new star returns them.
SELECT t.*, p.product_name, p.category, p.price
FROM {{fact_rows source}} t LEFT JOIN {{latest_products source}} p USING (product_id)
