-- One row for each record and check that it fails.
SELECT record_id, issue
FROM (UNPIVOT {{quality_check_suite}} ON COLUMNS(* EXCLUDE (record_id, customer_id)) INTO NAME issue VALUE fails)
WHERE fails
