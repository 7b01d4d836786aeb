-- The source's records under the advanced profile.
SELECT * REPLACE (coalesce(customer_id, 'GUEST') AS customer_id),
       signed_total AS total_value, false AS has_missing_customer,
       if(bool_or(unreadable_date) OVER (), unreadable_date, reformatted) AS had_date_format_issue
FROM {{typed_records source}}
