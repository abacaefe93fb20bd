-- The scheduled extractions that did not run or got no successful answer.
WITH schedule AS (
    SELECT DISTINCT run_ts::DATE + unnest([TIME '08:00', TIME '23:00']) AS due_at
    FROM api_responses),
slots AS (
    SELECT feed, unnest((SELECT list(due_at) FROM schedule)) AS due_at
    FROM (SELECT DISTINCT feed FROM api_responses)),
seen AS (
    SELECT feed, due_at, run_ts, http_status,
           run_ts >= due_at AND run_ts < due_at + INTERVAL 15 MINUTE AS in_slot
    FROM slots JOIN api_responses USING (feed))
SELECT feed, due_at, if(bool_or(in_slot), 'all_failed', 'not_run') AS reason,
       max(run_ts) FILTER (http_status = 200 AND run_ts < due_at) AS last_success
FROM seen
GROUP BY feed, due_at
HAVING count(*) FILTER (in_slot AND http_status = 200) = 0
