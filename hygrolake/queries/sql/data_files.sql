-- The objects that are bronze files, with their folder.
SELECT *, object_key[19:22] AS year, object_key[30:31] AS month
FROM bronze_files
WHERE regexp_full_match(object_key, 'raw/readings/year=\d{4}/month=\d\d/[^/]+\.csv\.gz')
