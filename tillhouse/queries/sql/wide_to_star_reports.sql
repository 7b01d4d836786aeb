-- The standard reports on a star normalised from the wide table, with every total counted for its region.
SELECT * FROM {{stacked_reports fully_reported wide_to_star_migration}}
