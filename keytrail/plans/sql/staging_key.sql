SELECT object_key,
    'staging/' || regexp_replace(string_split(object_key, '/')[-1], '[^\pL\pN._-]', '_', 'g') AS staging_key
FROM hit_files
