-- The stored transactions with the id and attributes of their stored product, null without one.
SELECT t.* EXCLUDE (product_id), p.* FROM star_transactions t LEFT JOIN star_products p ON t.product_id = p.product_id
