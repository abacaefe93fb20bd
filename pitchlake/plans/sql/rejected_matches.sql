-- Quarantine at ``target`` the bronze entries that cannot reach silver, and list them.
WITH envelopes AS (
    FROM bronze_history
    QUALIFY row_number() OVER (
        PARTITION BY source_file, competition_code ORDER BY ingestion_ts DESC) = 1)
SELECT source_file, competition_code, position,
       CASE WHEN raw_id IS NULL THEN 'null_id'
            WHEN match_id IS NULL THEN 'id_overflow'
            WHEN utc_date IS NULL THEN 'null_date'
            WHEN match_timestamp_utc IS NULL THEN 'bad_date' END AS reason,
       raw_id, utc_date AS raw_date
FROM {{typed_entries}}
WHERE reason IS NOT NULL
