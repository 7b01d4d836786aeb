-- Transactions with their product attributes and month, as written to one flat table for a dashboard tool.
SELECT *, strftime(date_std, '%Y-%m') AS month FROM star_transactions JOIN star_products USING (product_id)
