"""Generate a small snapshot with frequent ties, nulls, duplicates and malformed records.

All data is synthetic, including the corrupted bodies. Values are sampled from short lists to force
collisions, and dates cluster around 2019-02-16, a 25-hour day in the local time zone (end of DST).
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import build

_CODES = ["CL", "CL", "CL", "BSA", "BSA", "BSB", "2152", "ZZ", " bsa", "", None]
_LEAGUES = {
    "CL": "Taça",
    "BSA": "Série A",
    "BSB": "Série A",
    "2152": "Taça",
    "IDLE": "Idle",
}
_TEAMS = [
    "Ilhéu",
    "Ilhéu",
    " ILHÉU",
    "Alva",
    "Alva",
    "Alva",
    "Rio  Sul",
    "rio sul",
    "𝔸",
    "Ｚ",
]
_CRESTS = ["a.png", "b.png", " ", "", "", None, None, None]
_STATUSES = ["FINISHED"] * 6 + [
    "IN_PLAY",
    "IN_PLAY",
    "PAUSED",
    "TIMED",
    "SCHEDULED",
    "POSTPONED",
]
_EDGE_CASE_IDS = [None, 0, -7, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 5_000_000_000]
_EDGE_CASE_KICKOFFS = [
    None,
    "",
    "TBD",
    "16/02/2019 19:00",
    "2019-02-30T19:00:00Z",
    "2019-02-16",
    "2019-02-16T19:00:00",
    "2019-02-16T19:00Z",
    "2019-02-16 19:00:00Z",
    " 2019-02-16T19:00:00Z",
    "2019-02-16T19:00:00Z\n",
    "2019-02-16T24:00:00Z",
    "2019-02-16T15:00:00-04:00",
    "2019-02-17T08:29:59.5+05:30",
]
_MALFORMED_BODIES = [
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "[1]",
    "[null]",
    "<html>502</html>",
    '[{"season',
]
_INVALID_FILE_NAMES = [
    "notes.txt",
    "matches_data_20190230_050000.json",
    "matches_data_20190216_x.json",
]


class EdgeCaseTableGenerator:
    """Generate random rows for each input table, enforcing only the real tables' constraints."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def all(self) -> dict[str, list[dict]]:
        return {
            "leagues": [
                {"code": code, "league_name": name} for code, name in _LEAGUES.items()
            ],
            "silver_matches": [
                self._match(match_id) for match_id in [*range(10, 250), 2**31]
            ],
            "match_updates": self._with_copies([self._update(i) for i in range(400)]),
            "api_responses": self._with_copies([self._response(i) for i in range(120)]),
            "landing_files": [self._file(path) for path in self._paths()],
            "bronze_history": self._with_copies(self._loads()),
            "gold_daily_stats": self._with_copies(self._figures()),
        }

    def _figures(self) -> list[tuple]:
        return [
            (
                name,
                datetime(2019, 2, day).date(),
                3,
                *self._usually((8, 2.67), [(None, None)]),
            )
            for name in [None, *sorted(set(_LEAGUES.values()))[1:]]
            for day in (9, 15, 16)
        ]

    def _match(self, match_id: int) -> dict:
        days_back = self._pick([0, 0, 0, 7, 28, 200])
        return build.match(
            match_id,
            kickoff=self._moment(hours=[1, 2, 23]) - timedelta(days_back),
            ingestion_ts=self._moment(),
            league_name=self._pick([*_LEAGUES.values(), "serie a", None]),
            **self._state(),
        )

    def _update(self, update_id: int) -> dict:
        updated_at = self._moment()
        delay = timedelta(seconds=self._pick([-5, 0, 1.5, 600, 601, 200_000]))
        return build.update(
            update_id,
            11 if update_id % 3 == 0 else self._id(),
            updated_at,
            received_at=updated_at + delay,
            utc_date=self._kickoff(),
            referees=self._referees(),
            venue=self._pick(["Arena", None]),
            **self._state(),
        )

    def _response(self, response_id: int) -> dict:
        valid_body = build.as_json({"matches": self._entries()})
        corrupt_bodies = [
            None,
            valid_body[:-3],
            f"{valid_body} x",
            f"[{valid_body}]",
            '{"matches": {}}',
        ]
        return build.response(
            response_id,
            feed=self._pick(["a", "a", "a-b", "a b", "é%20"]),
            run_ts=self._moment(hours=[1, 2, 8, 8, 23, 23]),
            competition_code=self._pick(_CODES[:-1]),
            http_status=self._usually(200, [None, 429, 500]),
            body=self._usually(valid_body, corrupt_bodies + _MALFORMED_BODIES),
        )

    def _file(self, path: str) -> dict:
        envelopes = [
            self._envelope(self._pick(_CODES)) for _ in range(self._pick([1, 2, 3]))
        ]
        valid_body = build.as_json(envelopes)
        wrong_type_bodies = [
            valid_body.replace("2026", '"2026"'),
            valid_body.replace('"TIMED"', "7"),
        ]
        body = self._usually(
            valid_body,
            [valid_body[:-1], f"{valid_body}]", *wrong_type_bodies, *_MALFORMED_BODIES],
        )
        return {"file_path": path, "landed_at": self._moment(), "body": body}

    def _loads(self) -> list[dict]:
        return [
            {**self._envelope(code), "source_file": path, "ingestion_ts": loaded_at}
            for path in self._paths()
            for code in dict.fromkeys(self._random.sample(_CODES, 2))
            for loaded_at in dict.fromkeys(
                [self._moment(), self._moment() - timedelta(20)]
            )
        ]

    def _paths(self) -> list[str]:
        timestamps = [
            f"201902{day}_{time}"
            for day in (15, 16, 17)
            for time in ("060000", "235959")
        ]
        feeds = ["a", "a-b", "é [1]"]
        valid_paths = [
            build.file_path(timestamp, feed)
            for timestamp in timestamps
            for feed in feeds
        ]
        invalid_paths = [f"raw/a/{name}" for name in _INVALID_FILE_NAMES]
        return [*valid_paths, *invalid_paths, "raw/matches_data_20190216_120000.json"]

    def _envelope(self, code: str | None) -> dict:
        return build.envelope(
            code=code, matches=self._entries(), area=self._pick(["south", None])
        )

    def _entries(self) -> list | None:
        return self._usually(
            [self._entry() for _ in range(self._pick([1, 6, 12]))], [None, []]
        )

    def _entry(self) -> dict | None:
        base_entry = build.entry(
            self._id(),
            self._score(),
            self._kickoff(),
            status=self._status(),
            homeTeam={"name": self._team(), "crest": self._pick(_CRESTS), "tla": None},
            referees=self._referees(),
        )
        edge_cases = [
            None,
            {**base_entry, "score": None},
            {**base_entry, "awayTeam": None, "odds": {"home": 1.5}},
        ]
        return self._usually(base_entry, edge_cases)

    def _state(self) -> dict:
        return {
            "score": self._score(),
            "status": self._status(),
            "competition_code": self._pick(_CODES),
            "season": self._pick([2018, 2018, 2019, 2019, None]),
            "home_team": self._team(),
            "away_team": self._team(),
            "logo_home": self._usually(None, _CRESTS),
            "logo_away": self._pick(["", None]),
        }

    def _referees(self) -> list | None:
        officials = [
            {
                "id": self._pick([1, 1, 2, 3, None]),
                "name": self._pick(["Ana", "ana", None]),
                "type": self._pick(["REFEREE", "FOURTH_OFFICIAL", None]),
            }
            for _ in range(2)
        ]
        return self._usually(officials, [None, [], [None]])

    def _moment(self, hours: list[int] | None = None) -> datetime:
        hour = self._pick(hours or [1, 2, 3, 12, 19, 21, 23])
        seconds = self._usually(0, [0.25, 899, 900, 3599])
        return datetime(2019, 2, self._pick([15, 16, 16, 17]), hour) + timedelta(
            seconds=seconds
        )

    def _kickoff(self) -> str | None:
        return self._usually(f"{self._moment().isoformat()}Z", _EDGE_CASE_KICKOFFS)

    def _id(self) -> int | None:
        return self._usually(self._random.randrange(1, 60), _EDGE_CASE_IDS)

    def _team(self) -> str | None:
        return self._usually(
            self._pick(_TEAMS), [None, "", f"Guest {self._random.randrange(40)}"]
        )

    def _status(self) -> str | None:
        return self._usually(
            self._pick(_STATUSES), [None, "finished", "AWARDED", "TIMED"]
        )

    def _score(self) -> build.Score:
        goals = self._pick([0, 0, 1, 4]), self._pick([0, 0, 1, 2])
        return self._usually(goals, [(None, None), (1, None), (None, 0)])

    def _usually(self, default: object, edge_cases: list) -> object:
        return default if self._random.random() < 0.8 else self._pick(edge_cases)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows_with_duplicates, len(rows_with_duplicates))
