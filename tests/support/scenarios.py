"""A three-day scenario shared by tests that load bronze, silver and gold in different ways."""

from datetime import date

from pitchlake.sources.lake import Lake
from tests.support.build import entry, envelope, write_landing_file
from tests.support.compare import collect_sorted

# Match 2 gets its result in the evening, match 3 first appears a day before kickoff, and match 1
# is postponed by two days. The truncated JSON body is synthetic.
THREE_DAYS = {
    "20260110_050000": [
        envelope(entry(1), entry(2), entry(3, kickoff="2026-01-11T19:00:00Z"))
    ],
    "20260110_200000": [
        envelope(entry(2, (1, 1))),
        envelope(entry(4, (0, 3)), code="CL"),
    ],
    "20260111_050000": '[{"competition_code": "BSA", "matches": [',
    "20260111_200000": [envelope(entry(3, (2, 0), "2026-01-11T19:00:00Z"))],
    "20260112_200000": [envelope(entry(1, (4, 0), "2026-01-12T19:00:00Z"))],
}


def land_three_days(lake: Lake) -> list[date]:
    for timestamp, body in THREE_DAYS.items():
        write_landing_file(lake, timestamp, body)
    return [date(2026, 1, day) for day in (10, 11, 12)]


def collect_layers(lake: Lake) -> tuple[list, list, list]:
    """Collect the bronze, silver and gold rows as sorted lists for comparison."""
    bronze_rows = collect_sorted(lake.bronze.read(), "to_json(struct(*))")
    return bronze_rows, collect_sorted(lake.matches()), collect_sorted(lake.figures())
