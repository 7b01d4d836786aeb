-- Sales per region over positive totals only, largest first.
SELECT label AS region, total_sales, position FROM {{star_report_bundle}} WHERE report = 'region'
