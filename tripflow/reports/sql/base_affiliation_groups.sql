-- uses: cleaned_rides
WITH RECURSIVE bases AS (
    SELECT *
    FROM (SELECT DISTINCT unnest([dispatcher, affiliate]) AS base_num FROM cleaned_rides)
    WHERE regexp_full_match(base_num, '[A-Z][0-9]+')
), links AS (
    SELECT DISTINCT unnest([dispatcher, affiliate]) AS a, unnest([affiliate, dispatcher]) AS b
    FROM cleaned_rides
    WHERE dispatcher IN (FROM bases) AND affiliate IN (FROM bases)
), reached(origin, base_num) AS (
    -- Only a base without a lower neighbour can be the lowest of its group.
    SELECT base_num, base_num FROM bases WHERE base_num NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = base_num
)
SELECT base_num, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY base_num
