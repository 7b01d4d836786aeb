-- Each record's date text as a calendar day, with how it was read and whether it had to be reformatted.
SELECT record_id, date, date_std,
       if(date IS NULL, 'missing', coalesce(date_status, 'unparseable')) AS status, reformatted
FROM {{typed_records feed_records}}
