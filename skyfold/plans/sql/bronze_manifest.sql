-- Listed row files (.ndjson or .json) with folder date, size and rows read from each.
WITH per_file AS (SELECT source_file, count(*) AS rows FROM bronze_readings GROUP BY source_file)
SELECT l.file_path,
       CASE WHEN regexp_extract(l.file_path, '(^|/)extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) <> ''
            THEN try_cast(regexp_extract(l.file_path, '(^|/)extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) END
         AS extracted_date,
       l.size_bytes, coalesce(p.rows, 0) AS rows
FROM landed_files l LEFT JOIN per_file p ON p.source_file = l.file_path
WHERE regexp_matches(l.file_path, '\.(ndjson|json)$')
