WITH landed AS (
    SELECT * FROM credit_variants WHERE variant = 'landing' AND ip IS NOT NULL
    QUALIFY step >= min(step) FILTER (is_touch) OVER (PARTITION BY ip, journey_num)
), outcomes AS (
    SELECT ip, journey_num, bool_or(buys) AS converted, sum(revenue) AS earned FROM landed GROUP BY ALL
), moves AS (
    SELECT ip, journey_num, step, pagename FROM landed WHERE NOT buys AND pagename IS NOT NULL
    QUALIFY pagename IS DISTINCT FROM lag(pagename) OVER (PARTITION BY ip, journey_num ORDER BY step)
), starts AS (
    SELECT ip, journey_num, list(pagename ORDER BY step) AS trail, unnest(range(1, count(*))) AS first
    FROM moves GROUP BY ip, journey_num
), taken AS (
    SELECT DISTINCT ip, journey_num, trail[first:last] AS pages
    FROM (SELECT *, unnest(range(first + 1, len(trail) + 1)) AS last FROM starts)
)
SELECT pages, count(*) AS journeys, count(*) FILTER (converted) AS orders, sum(earned) AS revenue
FROM taken JOIN outcomes USING (ip, journey_num)
GROUP BY pages
HAVING count(*) >= 5 AND 10000 * count(*) >= (SELECT count(*) FROM outcomes)
