-- How many records fail each check, as a star load counts them: after missing customers have become guests.
SELECT array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(f.issue, '_')], ' ') AS issue,
       count(*) AS records
FROM {{check_failures}} f WHERE f.issue <> 'missing_customer' GROUP BY ALL
