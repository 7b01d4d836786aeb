-- The first storable record of each id.
SELECT * FROM {{storable_records source}} WHERE is_first
