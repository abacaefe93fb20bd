-- The valid JSON text body as a list of envelopes.
from_json(body, '[{
    "competition_code": "VARCHAR", "extraction_date": "VARCHAR", "season": "BIGINT",
    "matches": [{
        "id": "BIGINT", "utcDate": "VARCHAR", "status": "VARCHAR",
        "homeTeam": {"name": "VARCHAR", "crest": "VARCHAR"},
        "awayTeam": {"name": "VARCHAR", "crest": "VARCHAR"},
        "score": {"fullTime": {"home": "BIGINT", "away": "BIGINT"}},
        "referees": [{"id": "BIGINT"}]}]}]')
