-- The stored hits after all repairs.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(hit_time_gmt, '[0-9]{13}') THEN hit_time_gmt[:10]
        WHEN regexp_full_match(hit_time_gmt, '[0-9]{1,9}') THEN printf('%010d', hit_time_gmt::BIGINT)
        ELSE hit_time_gmt END AS hit_time_gmt,
    if(regexp_matches(event_list, '(^|,)[\s\v]*\+?0*1(\.[0-9]*)?[\s\v]*(,|$)'), '1', event_list) AS event_list,
    ip || coalesce(chr(9) || user_agent, '') AS ip
)
FROM (SELECT DISTINCT * REPLACE ('' AS source_file) FROM main.hits)
