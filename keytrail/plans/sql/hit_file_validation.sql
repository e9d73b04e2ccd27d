SELECT h.object_key, status, if(status = 'bad_header', array_to_string(lacking, ','), NULL) AS missing_columns,
    if(status = 'accepted', count(fields), NULL) AS data_lines,
    if(status = 'accepted', count(*) FILTER (len(fields) < len(names)), NULL) AS short_lines,
    if(status = 'accepted', count(*) FILTER (len(fields) > len(names)), NULL) AS long_lines
FROM file_headers h LEFT JOIN file_lines l ON l.object_key = h.object_key AND line_no > 1
GROUP BY h.object_key, status, lacking
