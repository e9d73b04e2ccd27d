-- The timed hits that have an ip, with the number of their visit.
SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY step)::BIGINT AS visit_no
FROM (
    SELECT *, coalesce(hit_second - lag(hit_second) OVER (PARTITION BY ip ORDER BY step) > 1800, true) AS opens
    FROM numbered_hits WHERE ip IS NOT NULL AND hit_second IS NOT NULL
)
