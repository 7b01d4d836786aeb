-- The customer table derived from the wide table, with an 'Unknown' member for sales without a customer.
SELECT customer_id FROM sales_wide WHERE customer_id IS NOT NULL
UNION
SELECT 'Unknown' FROM sales_wide WHERE customer_id IS NULL
