WITH weekly AS (
    SELECT purchase_week AS week_start, search_keyword, round(sum(revenue::DECIMAL(30, 7)), 2) AS amount
    FROM journey_searches WHERE credited AND is_known AND purchase_week IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT week_start, search_keyword, coalesce(earlier, 0) AS was, coalesce(amount, 0) AS became,
        if(became > was, 'up', 'down') AS direction
    FROM weekly
    FULL JOIN (SELECT week_start + 7 AS week_start, search_keyword, amount AS earlier FROM weekly)
        USING (week_start, search_keyword)
)
SELECT week_start, direction,
    row_number() OVER (PARTITION BY week_start, direction
    ORDER BY abs(became - was) DESC, search_keyword)::INT AS place,
    search_keyword, was::DOUBLE AS previous_revenue, became::DOUBLE AS revenue, (became - was)::DOUBLE AS delta
FROM moves
WHERE became != was AND week_start IN (SELECT week_start FROM weekly INTERSECT SELECT week_start + 7 FROM weekly)
QUALIFY place <= 20
