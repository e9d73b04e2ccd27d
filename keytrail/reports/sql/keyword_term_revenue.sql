WITH worded AS (
    SELECT *, regexp_split_to_array(search_keyword, '[\s\v\x{85}\pZ]+') AS pieces FROM journey_searches WHERE is_known
), terms AS (
    SELECT *,
        unnest(list_distinct(pieces || [pieces[i] || ' ' || pieces[i + 1] FOR i IN range(1, len(pieces))])) AS term
    FROM worded
)
SELECT term, len(string_split(term, ' '))::INT AS words, count(DISTINCT search_keyword) AS keywords,
    count(*) AS searches, count(*) FILTER (credited) AS orders, sum(revenue) AS revenue
FROM terms GROUP BY ALL
