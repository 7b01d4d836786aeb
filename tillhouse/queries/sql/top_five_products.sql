-- The five products with the highest total sales.
SELECT label AS product_id, product_name, total_sales, position FROM {{star_report_bundle}} WHERE report = 'top_product'
