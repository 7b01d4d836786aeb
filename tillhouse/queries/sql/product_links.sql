-- Each product id with a link for every name that it has had.
SELECT member, nullif(lower(trim(name, ' ')), '') AS link
FROM (SELECT product.id AS member, product.name AS name FROM sale_feed
      UNION SELECT product_id, product_name FROM star_products)
WHERE member IS NOT NULL
