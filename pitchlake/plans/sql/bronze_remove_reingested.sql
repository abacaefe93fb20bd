-- Remove repeated loads from bronze, and return the envelopes that stay.
SELECT source_file, competition_code, extraction_date, season, ingestion_ts,
       len(matches)::INTEGER AS match_count, count(*) OVER loads - 1 AS removed_rows
FROM bronze_history
WINDOW loads AS (PARTITION BY source_file, competition_code)
QUALIFY row_number() OVER (loads ORDER BY ingestion_ts) = 1
