-- Dates like 05/03/2023, reread day first where that is the habit of their delivery.
WITH year_last AS (
    SELECT record_id, batch_id, date_std,
           try_cast(regexp_extract(date, '(\d+)[-/](\d+)', 1) AS INT) AS a,
           try_cast(regexp_extract(date, '(\d+)[-/](\d+)', 2) AS INT) AS b
    FROM {{typed_records feed_records}}
    WHERE date_status = 'parsed' AND regexp_matches(date, '^[\s\v]*\d\d?[-/]\d\d?[-/]\d{4}')
), voted AS (
    SELECT *, count(*) FILTER (a > 12) OVER (PARTITION BY batch_id) AS day_first_votes,
              count(*) FILTER (b > 12) OVER (PARTITION BY batch_id) AS month_first_votes
    FROM year_last
)
SELECT record_id, batch_id, day_first_votes, month_first_votes, date_std,
       if(day_first_votes > month_first_votes, make_date(year(date_std), b, a), date_std) AS resolved_date
FROM voted WHERE a <= 12 AND b <= 12 AND a <> b
