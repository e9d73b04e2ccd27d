-- The pairs of referrer and page address that lead in from another site.
SELECT DISTINCT referrer, page_url, lower(source.domain) AS channel
FROM hits JOIN url_domains source ON source.url = referrer JOIN url_domains target ON target.url = page_url
WHERE source.domain != '' AND target.domain != '' AND lower(source.domain) != lower(target.domain)
