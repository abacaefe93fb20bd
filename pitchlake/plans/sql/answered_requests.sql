-- The successful responses for tracked competitions that list matches.
SELECT response_id, feed, run_ts, competition_code, answer -> '$.matches' AS listed,
       'raw/' || feed || '/matches_data_'
           || strftime((run_ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d_%H%M%S')
           || '.json' AS file_path
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM api_responses)
SEMI JOIN leagues ON competition_code = code
WHERE http_status = 200 AND json_array_length(answer, '$.matches') > 0
