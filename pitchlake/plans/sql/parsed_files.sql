-- Every landing file with its stamp, and its envelopes if it is well formed.
SELECT file_path AS source_file, body, {{file_stamp}} AS file_ts,
       regexp_full_match(body, '\s*') AS is_blank,
       CASE WHEN {{is_envelope_array}} THEN {{body_envelopes}} END AS listed
FROM landing_files
