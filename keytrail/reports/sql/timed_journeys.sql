-- The timed hits, with journeys formed among themselves.
SELECT * REPLACE (
    count(*) FILTER (is_purchase) OVER (PARTITION BY ip ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS journey_num)
FROM numbered_hits WHERE hit_second IS NOT NULL
