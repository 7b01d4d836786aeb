-- Each record's numeric price and absolute quantity, with its exact total both without and with the sign.
SELECT record_id, price, quantity, had_negative_quantity, absolute_total, signed_total
FROM {{typed_records feed_records}}
