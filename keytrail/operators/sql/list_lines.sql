-- The products of every distinct product list.
WITH pieces AS (
    SELECT product_list, unnest(products) AS product, generate_subscripts(products, 1) - 1 AS product_no
    FROM (SELECT DISTINCT product_list, coalesce(string_split(product_list, ','), [NULL]) AS products FROM hits)
), parsed AS (
    SELECT *, string_split(product, ';') AS fields,
        [CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM pieces
)
SELECT product_list, product_no::INT AS product_no, product, len(fields) AS field_count,
    nullif(fields[1], '') AS category, nullif(fields[2], '') AS product_name,
    numbers[3] AS quantity, numbers[4] AS price, string_split(nullif(fields[5], ''), '|') AS event_codes,
    CASE WHEN coalesce(product, '') = '' THEN 'empty'
        WHEN quantity * price IS NULL THEN 'malformed' ELSE 'ok' END AS status,
    coalesce(quantity * price, 0) AS revenue
FROM parsed
