SELECT object_key,
    fields[list_position(names, 'hit_time_gmt')] AS hit_time_gmt,
    fields[list_position(names, 'date_time')] AS date_time,
    fields[list_position(names, 'user_agent')] AS user_agent,
    fields[list_position(names, 'ip')] AS ip,
    fields[list_position(names, 'event_list')] AS event_list,
    fields[list_position(names, 'geo_city')] AS geo_city,
    fields[list_position(names, 'geo_region')] AS geo_region,
    fields[list_position(names, 'geo_country')] AS geo_country,
    fields[list_position(names, 'pagename')] AS pagename,
    fields[list_position(names, 'page_url')] AS page_url,
    fields[list_position(names, 'product_list')] AS product_list,
    fields[list_position(names, 'referrer')] AS referrer
FROM file_headers JOIN file_lines USING (object_key)
WHERE status = 'accepted' AND line_no > 1
