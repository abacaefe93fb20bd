-- Run one day on top of the stored bronze and silver, and return that day of gold.
SELECT * FROM {{backfill_medallion}} WHERE match_day = DATE '2019-02-16'
