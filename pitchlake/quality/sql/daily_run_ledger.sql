-- What each daily run had as input, and what became of it.
WITH calendar AS (
    SELECT DATE '2019-02-14' + range::INTEGER AS run_day FROM range(10)),
file_counts AS (
    SELECT file_ts::DATE AS run_day, count(*) AS files,
           count(*) FILTER (listed IS NULL AND NOT is_blank) AS malformed_files
    FROM {{parsed_files}}
    GROUP BY ALL),
entry_counts AS (
    SELECT stamp::DATE AS run_day, count(*) AS listed, count(*) - count(match_id) AS bad_id,
           count(match_id) FILTER (match_day IS NULL) AS bad_date,
           count(match_id) FILTER (match_day != stamp::DATE) AS other_day,
           count(match_id) FILTER (match_day = stamp::DATE)
               - count(DISTINCT match_id) FILTER (match_day = stamp::DATE) AS superseded,
           count(DISTINCT match_id) FILTER (match_day = stamp::DATE) AS kept
    FROM {{landed_entries}}
    GROUP BY ALL)
SELECT run_day, if(files IS NULL, 'no_input', 'ok') AS status,
       coalesce(COLUMNS(* EXCLUDE (run_day)), 0)
FROM calendar LEFT JOIN file_counts USING (run_day) LEFT JOIN entry_counts USING (run_day)
