-- The transactions, with their products, of a new star loaded from the checked JSON files.
SELECT * FROM {{loaded_star accepted_records advanced_records json_records file_elements}}
