-- Every distinct version of each product in the feed, before one is chosen for the dimension.
SELECT product_id, product_name, category, price, count(*) AS records
FROM {{typed_records feed_records}} WHERE product_id IS NOT NULL GROUP BY ALL
