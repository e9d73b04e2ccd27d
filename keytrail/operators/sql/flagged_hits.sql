-- Every hit with its flags, event codes and time.
SELECT *,
    coalesce(regexp_full_match(event_list, '[\s\v]*\+?0*1(\.[0-9]*)?[\s\v]*'), false) AS is_purchase,
    coalesce(regexp_matches(event_list, '(^|,)[\s\v]*\+?0*1(\.[0-9]*)?[\s\v]*(,|$)'), false) AS lists_purchase,
    regexp_matches(referrer, (SELECT string_agg(engine_domain, '|') FROM search_engines)) AS is_search,
    [trim(code, ' ') FOR code IN string_split(event_list, ',')] AS codes,
    CASE WHEN regexp_full_match(hit_time_gmt, '[0-9]{10}') THEN hit_time_gmt::BIGINT END AS hit_second,
    make_timestamp(hit_second * 1000000)::DATE AS hit_date,
    date_trunc('week', hit_date)::DATE AS hit_week
FROM hits
