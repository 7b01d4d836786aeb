-- Records without a valid price, revalued at the product's last valid price or else at its list price.
WITH records AS {{typed_records feed_records}}
SELECT r.record_id, r.product_id, coalesce(v.price, p.price)::DECIMAL(18,6) AS filled_price,
       CASE WHEN v.price > 0 THEN 'feed' WHEN p.price > 0 THEN 'dimension' ELSE 'none' END AS source,
       v.record_id AS source_record_id,
       (r.raw_quantity::DECIMAL(20,0) * filled_price)::DECIMAL(38,6) AS total_value
FROM (SELECT * FROM records WHERE price IS NULL OR price <= 0) r
ASOF LEFT JOIN (SELECT * FROM records WHERE price > 0) v ON r.product_id = v.product_id AND r.arrival > v.arrival
LEFT JOIN star_products p ON r.product_id = p.product_id AND p.price > 0
