-- How many days after the sale records arrive, which tells when a reporting period is complete.
SELECT (received_at::DATE - date_std)::INT AS lag_days, count(*) AS records,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM {{typed_records feed_records}} WHERE date_std IS NOT NULL GROUP BY lag_days
