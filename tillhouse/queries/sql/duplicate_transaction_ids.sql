-- The repeated transaction ids, with their numbers of copies, of distinct versions and of deliveries.
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, product_name, category, price_text, raw_quantity, date, region))
           AS versions,
       count(DISTINCT batch_id) AS batches,
       arg_min(record_id, arrival) AS first_record_id, arg_max(record_id, arrival) AS last_record_id
FROM {{feed_records}} GROUP BY transaction_id HAVING count(*) > 1
