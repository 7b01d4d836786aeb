-- The transactions, with their products, of a new star loaded from the JSON log without its replayed lines.
SELECT * FROM {{loaded_star accepted_records advanced_records json_records record_lines}}
