-- The standard reports with which a checked load of the JSON files ends.
SELECT * FROM {{stacked_reports positively_reported advanced_etl_star_load}}
