-- The shapes of date text in the feed and how well each is read, for spotting a sender's new format.
SELECT regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape, count(*) AS records,
       count(*) FILTER (date_status = 'parsed') AS parsed, count(*) FILTER (date_status = 'repaired') AS repaired,
       count(*) FILTER (unreadable_date) AS unparseable, count(DISTINCT batch_id) AS batches, min(date) AS example
FROM {{typed_records feed_records}} GROUP BY shape
