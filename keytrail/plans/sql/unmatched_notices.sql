-- This covers keys that are valid UTF-8.
WITH sent AS (
    SELECT *, json_extract_string(try_cast(payload AS JSON), '$.Records[' || record_no || '].s3.object.key') AS sent_key
    FROM stage_arrivals JOIN arrival_notices USING (notice_id)
)
SELECT DISTINCT notice_id, record_no, sent.object_key, f.object_key AS meant_key,
    f.object_key IN (SELECT object_key FROM stage_arrivals) AS otherwise_notified
FROM sent JOIN hit_files f ON regexp_full_match(
    f.object_key, array_to_string([regexp_escape(url_decode(piece)) FOR piece IN string_split(sent_key, '+')], '[+ ]'))
WHERE url_decode(sent_key) = sent.object_key AND sent.object_key NOT IN (SELECT object_key FROM hit_files)
