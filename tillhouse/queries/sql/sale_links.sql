-- Each record with a link for its id and one for its content.
SELECT record_id AS member,
       unnest([CASE WHEN transaction_id <> '' THEN 'id ' || transaction_id END,
               CASE WHEN customer_id <> '' AND product.id <> '' AND quantity IS NOT NULL AND date <> '' AND region <> ''
                    THEN json_array(customer_id, product.id, quantity, date, region)::VARCHAR END]) AS link
FROM sale_feed
