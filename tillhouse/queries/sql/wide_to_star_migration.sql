-- The transactions, with their products, of a new star normalised from the wide table.
SELECT * EXCLUDE (has_suspicious_values) FROM {{loaded_star wide_sales}}
