-- The feed without its exact resends; corrections stay.
SELECT DISTINCT * EXCLUDE (record_id, has_product) FROM {{export_feed_json}}
