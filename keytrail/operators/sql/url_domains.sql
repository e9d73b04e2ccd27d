-- Every address with the registered domain of its host.
WITH hosts AS (
    SELECT DISTINCT host, list_reverse(string_split(lower(host), '.')) AS labels FROM url_parts
), rules AS (
    SELECT list_reverse(string_split(lower(ltrim(suffix_rule, '!')), '.')) AS pattern,
        suffix_rule LIKE '!%' AS is_exception
    FROM suffix_rules WHERE NOT is_private
), matches AS (
    SELECT host, pattern, is_exception
    FROM (SELECT host, labels[:unnest(generate_series(1, len(labels)))] AS pattern FROM hosts)
    JOIN rules USING (pattern)
    UNION ALL
    SELECT host, pattern, is_exception
    FROM hosts JOIN rules ON list_contains(pattern, '*') AND len(pattern) <= len(labels)
    WHERE list_bool_and(list_transform(pattern, lambda label, place: label IN ('*', labels[place])))
), lengths AS (
    SELECT host, coalesce(max(len(pattern)) FILTER (is_exception), max(len(pattern)) + 1) AS kept
    FROM matches GROUP BY host
)
SELECT url, host, query,
    if(string_split(host, '.')[-kept] != '', array_to_string(string_split(host, '.')[-kept:], '.'), '') AS domain
FROM url_parts LEFT JOIN lengths USING (host)
