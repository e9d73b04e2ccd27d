-- This covers keys that are valid UTF-8.
WITH records AS (
    SELECT notice_id, unnest(found) AS record, generate_subscripts(found, 1) - 1 AS record_no
    FROM (SELECT notice_id, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS found FROM arrival_notices)
), created AS (
    SELECT DISTINCT notice_id, record_no::INT AS record_no, json_extract_string(record, '$.s3.bucket.name') AS bucket,
        url_decode(json_extract_string(record, '$.s3.object.key')) AS object_key,
        'staging/' || regexp_replace(string_split(object_key, '/')[-1], '[^\pL\pN._-]', '_', 'g') AS staging_key
    FROM records
    WHERE json_extract_string(record, '$.eventName') LIKE 'ObjectCreated%' AND object_key LIKE 'input/%.tsv'
)
SELECT *, count(DISTINCT object_key) OVER (PARTITION BY staging_key) > 1 AS collides FROM created
