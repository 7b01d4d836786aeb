-- The lines that are records, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY received_at, line_id) AS arrival FROM {{judged_lines}} WHERE status = 'record'
