-- Silver compared, day by day, with what bronze says it should hold.
WITH due AS {{expected_matches}},
held AS {{dated_matches}},
findings AS (
    SELECT due.match_day,
           CASE WHEN held.match_id IS NULL THEN 'missing'
                WHEN held.match_day != due.match_day THEN 'wrong_day'
                WHEN held.status IS DISTINCT FROM due.status
                  OR held.score_home IS DISTINCT FROM due.score_home
                  OR held.score_away IS DISTINCT FROM due.score_away THEN 'stale'
                ELSE 'agreeing' END AS finding
    FROM due LEFT JOIN held ON held.match_id = due.match_id
    UNION ALL
    SELECT match_day, 'unexpected' FROM held ANTI JOIN due USING (match_id))
SELECT match_day, count(*) FILTER (finding != 'unexpected') AS expected,
       count(*) FILTER (finding = 'missing') AS missing,
       count(*) FILTER (finding = 'wrong_day') AS wrong_day,
       count(*) FILTER (finding = 'stale') AS stale,
       count(*) FILTER (finding = 'agreeing') AS agreeing,
       count(*) FILTER (finding = 'unexpected') AS unexpected
FROM (SELECT DISTINCT {{file_stamp}}::DATE AS match_day FROM bronze_history)
LEFT JOIN findings USING (match_day)
WHERE match_day IS NOT NULL
GROUP BY match_day
