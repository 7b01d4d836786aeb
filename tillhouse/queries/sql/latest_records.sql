-- The last storable record of each id in the feed, under the advanced profile.
SELECT * FROM {{storable_records advanced_records feed_records}} WHERE is_last
