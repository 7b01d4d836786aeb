-- The records whose quantity, price or total breaks a business limit, and which limit it is.
SELECT record_id, transaction_id, product_id, quantity, price, signed_total AS total_value,
       (quantity > 1000) IS TRUE AS high_quantity, (price < 0.01) IS TRUE AS low_price,
       (signed_total > 100000) IS TRUE AS high_total
FROM {{typed_records feed_records}} WHERE has_suspicious_values
