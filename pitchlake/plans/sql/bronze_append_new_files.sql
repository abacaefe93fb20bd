-- Append the landing files that bronze lacks, and describe every row it then holds.
WITH new_files AS (
    SELECT *, TIMESTAMP '2019-02-26 00:00:00' AS ingestion_ts
    FROM {{parsed_files}} ANTI JOIN bronze_history USING (source_file)
    WHERE file_ts IS NOT NULL)
SELECT source_file, competition_code, extraction_date, season,
       len(matches)::INTEGER AS match_count, ingestion_ts, false AS is_corrupt
FROM bronze_history
UNION ALL
SELECT source_file, e.competition_code, e.extraction_date, e.season, len(e.matches)::INTEGER,
       ingestion_ts, false
FROM (SELECT source_file, ingestion_ts, unnest(listed) AS e FROM new_files)
UNION ALL
SELECT source_file, NULL, NULL, NULL, NULL, ingestion_ts, true
FROM new_files WHERE listed IS NULL AND NOT is_blank
