-- Every entry of bronze. A greater recency is a later extraction.
WITH envelopes AS (FROM bronze_history)
SELECT *, row_number() OVER (ORDER BY stamp, source_file, ingestion_ts,
                                      competition_code NULLS FIRST, position) AS recency
FROM {{typed_entries}}
