-- The three standard reports in one result: positive sales by region, top five products and monthly trend.
SELECT * FROM {{stacked_reports positively_reported stored_sales}}
