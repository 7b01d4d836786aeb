-- The flat, typed records in a folder of JSON array files; broken files are listed and skipped.
SELECT file_id, position, transaction_id, customer_id, product_id, product_name, category, price,
       raw_quantity AS quantity, date, region
FROM {{typed_records json_records file_elements}}
