-- The last non-blank value of each parameter of every address, decoded, and cleaned like a keyword.
WITH pieces AS (
    SELECT url, unnest(string_split(query, '&')) AS piece, generate_subscripts(string_split(query, '&'), 1) AS place
    FROM url_parts
), decoded AS (
    -- Text is decoded one UTF-8 sequence, or start of one, at a time.
    SELECT url, place, [
        array_to_string([
            coalesce(try(url_decode(token)), chr(65533))
            FOR token IN regexp_extract_all(
                replace(side, '+', ' '),
                '(?i)%(c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]'
                || '|%(e0%[ab]|ed%[89]|e[1-9abcef]%[89ab])[0-9a-f](%[89ab][0-9a-f])?'
                || '|%(f0%[9ab]|f4%8|f[1-3]%[89ab])[0-9a-f](%[89ab][0-9a-f]){0,2}'
                || '|%[0-9a-f]{2}|%|[^%]+')
        ], '')
        FOR side IN [split_part(piece, '=', 1), substr(piece, strpos(piece, '=') + 1)]
    ] AS sides
    FROM pieces
    WHERE strpos(piece, '=') BETWEEN 1 AND length(piece) - 1
), final AS (
    SELECT url, sides[1] AS param_name, arg_max(sides[2], place) AS param_value FROM decoded GROUP BY ALL
)
-- lower() maps letter by letter, so the two letters whose full mapping differs come first.
SELECT *, regexp_replace(
    lower(regexp_replace(
        replace(param_value, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')),
    '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS cleaned
FROM final
