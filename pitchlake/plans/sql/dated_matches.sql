-- Silver with its local day.
SELECT *, match_timestamp_br::DATE AS match_day FROM silver_matches
