-- Whether the text body is a complete JSON array of envelopes with values of the right types.
SELECT coalesce(bool_and(CASE
    WHEN place = '$' THEN type = 'ARRAY'
    WHEN place = '$#' THEN type = 'OBJECT'
    WHEN type = 'NULL' THEN true
    WHEN place SIMILAR TO '\$#\.matches(#\.referees)?' THEN type = 'ARRAY'
    WHEN place SIMILAR TO '\$#\.matches#(\.(homeTeam|awayTeam|score(\.fullTime)?|referees#))?'
        THEN type = 'OBJECT'
    WHEN place SIMILAR TO '\$#\.(season|matches#\.((referees#\.)?id|score\.fullTime\.(home|away)))'
        THEN type IN ('BIGINT', 'UBIGINT')
    WHEN place SIMILAR TO '\$#\.(competition_code|extraction_date|matches#\.(utcDate|status))'
      OR place SIMILAR TO '\$#\.matches#\.(homeTeam|awayTeam)\.(name|crest)'
      OR place SIMILAR TO '\$#\.matches#\.referees#\.(name|nationality|type)'
        THEN type = 'VARCHAR'
    ELSE true END), false)
FROM (SELECT regexp_replace(fullkey, '\[\d+\]', '#', 'g') AS place, type
      FROM json_tree(CASE WHEN json_valid(body) THEN body ELSE 'null' END))
