WITH urls AS (SELECT referrer AS url FROM hits UNION SELECT page_url FROM hits)
SELECT url,
    regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2) AS authority,
    rtrim(regexp_replace(string_split(authority, '@')[-1], ':[0-9]*$', ''), '.') AS host,
    regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1) AS query
FROM urls
WHERE url IS NOT NULL
