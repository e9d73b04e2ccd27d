-- The fields of every line with text in every bucket object. Line 1 is the header.
WITH files AS (
    SELECT object_key, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '[\r\n]')
        IF trim(line, ' ' || chr(9)) != ''
    ] AS texts
    FROM hit_files
), lines AS (
    SELECT object_key, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM files
)
SELECT object_key, line_no, [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
] AS fields
FROM lines
