-- The source's records under the basic profile.
SELECT *, absolute_total AS total_value, customer_id IS NULL AS has_missing_customer,
       reformatted AS had_date_format_issue
FROM {{typed_records source}}
