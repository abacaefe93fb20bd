-- The UTC time of the text utc_date, or null.
CASE WHEN regexp_full_match(
        utc_date,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)')
     THEN try_cast(utc_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
