-- For each member of the source, the least member that it reaches through shared non-null links.
WITH RECURSIVE members AS {{source}}, spokes AS (
    SELECT DISTINCT member, min(member) OVER (PARTITION BY link) AS hub FROM members WHERE link IS NOT NULL
), edges AS (
    SELECT member AS a, hub AS b FROM spokes UNION SELECT hub, member FROM spokes
), reached (member, origin) AS (
    SELECT DISTINCT member, member FROM members WHERE member NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN edges ON member = a WHERE origin < b
)
SELECT member, min(origin) AS least_member FROM reached GROUP BY member
