-- An alert for each pair of conflicting versions of a transaction that arrive within a day.
WITH records AS (
    SELECT *,
           json_array(customer_id, product_id, product_name, category, price_text, raw_quantity, date, region) AS content
    FROM {{feed_records}} WHERE transaction_id <> ''
)
SELECT a.record_id AS first_record_id, b.record_id AS second_record_id, transaction_id,
       (epoch_us(b.received_at) - epoch_us(a.received_at)) // 1000000 AS seconds_apart
FROM records a JOIN records b USING (transaction_id)
WHERE a.arrival < b.arrival AND b.received_at <= a.received_at + INTERVAL 24 HOUR
  AND a.content::VARCHAR <> b.content::VARCHAR
