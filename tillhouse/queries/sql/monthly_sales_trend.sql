-- Total sales per calendar month, oldest first.
SELECT label AS month, total_sales AS monthly_sales, position FROM {{star_report_bundle}} WHERE report = 'month'
