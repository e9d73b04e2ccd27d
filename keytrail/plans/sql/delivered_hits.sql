-- The hits of the accepted bucket objects, shaped like the stored ones.
SELECT * RENAME (object_key AS source_file) FROM load_hits_tsv
