SELECT (3 - grouping(geo_country) - grouping(geo_region) - grouping(geo_city))::INT AS depth,
    geo_country, geo_region, geo_city, count(*) AS searches, count(DISTINCT ip) AS visitors,
    count(*) FILTER (credited) AS orders, sum(revenue) AS revenue
FROM credit_variants WHERE variant = 'place' AND is_touch
GROUP BY ROLLUP (geo_country, geo_region, geo_city) HAVING count(*) > 0
