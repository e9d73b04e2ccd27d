-- Every bucket object with its header's names and its status.
WITH headers AS (
    SELECT f.object_key, [lower(name) FOR name IN fields] AS names,
        [name FOR name IN ['event_list', 'hit_time_gmt', 'ip', 'product_list', 'referrer']
            IF NOT list_contains(names, name)] AS lacking,
        [name FOR name IN names IF name IN ('hit_time_gmt', 'date_time', 'user_agent', 'ip', 'event_list', 'geo_city',
            'geo_region', 'geo_country', 'pagename', 'page_url', 'product_list', 'referrer')] AS known
    FROM hit_files f LEFT JOIN file_lines l ON l.object_key = f.object_key AND line_no = 1
)
SELECT object_key, names, lacking,
    CASE WHEN object_key NOT LIKE 'input/%.tsv' THEN 'ignored' WHEN names IS NULL THEN 'empty'
        WHEN len(lacking) > 0 OR list_unique(known) < len(known) THEN 'bad_header' ELSE 'accepted' END AS status
FROM headers
