WITH explained AS (
    SELECT search_engine_domain, hit_week AS week_start, revenue, is_known,
        count(*) OVER (PARTITION BY search_engine_domain, hit_week) AS all_searches,
        CASE WHEN search_keyword = '' THEN 'blank' WHEN query = '' THEN 'no_query'
            WHEN keyword_param IN given THEN 'typed'
            WHEN list_has_any(given, (SELECT list(keyword_param) || ['q'] FROM search_engines)) THEN 'other_param'
            ELSE 'no_value' END AS reason
    FROM journey_searches
    JOIN url_parts ON url = referrer
    LEFT JOIN (SELECT url, list(param_name) AS given FROM url_params GROUP BY url) USING (url)
)
SELECT search_engine_domain, week_start, reason, count(*) AS searches, sum(revenue) AS revenue,
    count(*) / any_value(all_searches) AS search_share
FROM explained WHERE NOT is_known GROUP BY ALL
