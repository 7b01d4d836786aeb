-- The feed's records after a trip through JSON array files, the form in which the loads take deliveries.
SELECT * EXCLUDE (record_id, has_product) FROM {{export_feed_json}}
