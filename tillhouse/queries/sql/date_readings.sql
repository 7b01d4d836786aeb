-- Each distinct date text of the source with the first form that reads it, before or after repair.
WITH texts AS (
    SELECT date, regexp_replace(regexp_replace(date, '^[\s\v]+|[\s\v]+$', '', 'g'), '(?s)[T ]\d{1,2}:\d\d.*', '') AS cut
    FROM (SELECT DISTINCT date FROM {{source}})
), attempts AS (
    SELECT date, 'parsed' AS status, cut AS text FROM texts
    UNION ALL
    SELECT date, 'repaired',
           regexp_replace(regexp_replace(cut, '(\d\d)[\s\v]+(\d\d)([-/\s\v])', '\1\2\3', 'g'), '[\s\v]+', '-', 'g')
    FROM texts
), readings AS (
    SELECT date, status,
           CASE WHEN regexp_full_match(text, '[1-9]\d{3}([-/ ]\d\d?[-/ ]\d\d?|\d{4})')
                THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d', '%Y %m %d', '%Y%m%d'])
                WHEN regexp_full_match(text, '\d\d?[-/]\d\d?[-/][1-9]\d{3}')
                THEN coalesce(try_strptime(text, ['%m/%d/%Y', '%m-%d-%Y']),
                              try_strptime(text, ['%d/%m/%Y', '%d-%m-%Y']))
                WHEN regexp_full_match(text, '([A-Za-z]+ \d\d?,|\d\d? [A-Za-z]+) [1-9]\d{3}')
                THEN try_strptime(text, ['%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y']) END::DATE AS date_std
    FROM attempts
)
SELECT date, min(status) AS date_status, arg_min(date_std, status) AS date_std
FROM readings WHERE date_std IS NOT NULL GROUP BY date
