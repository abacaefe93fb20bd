"""Test that Python workers receive landing file data in batches of bounded size."""

import pytest

from pitchlake import tasks
from pitchlake.sources.snapshot import Snapshot
from tests.support.build import (
    DAY,
    RUN_TS,
    as_json,
    entry,
    envelope,
    file_path,
    make_df,
    match,
    to_local_path,
)
from tests.support.compare import collect_sorted

NUM_FILES = 48
MAX_BYTES = 5_000_000


@pytest.fixture
def large_files(monkeypatch):
    """Return 12 MB of padded synthetic files and make writes fail on batches over ``MAX_BYTES``."""
    write_files = tasks.write_files

    def validate_batch_size(batch):
        if batch.nbytes > MAX_BYTES:
            raise ValueError(f"A worker was handed {batch.nbytes} bytes at once.")
        return batch

    def write_with_size_check(batches, **options):
        return write_files(map(validate_batch_size, batches), **options)

    monkeypatch.setattr(tasks, "write_files", write_with_size_check)
    monkeypatch.setattr(Snapshot, "_on_every_core", lambda _, df: df.coalesce(1))
    return [
        {
            "file_path": file_path("20260110_200000", f"feed{n}"),
            "landed_at": RUN_TS,
            "body": as_json([envelope(entry(n, (1, 0), venue=f"Park {n}"))])
            + " " * 250_000,
        }
        for n in range(NUM_FILES)
    ]


def test_daily_run_writes_landing_files_in_small_batches(query, large_files):
    gold = query(
        "daily_medallion_run", landing_files=large_files, day=DAY, run_ts=RUN_TS
    )
    assert collect_sorted(gold, "total_matches", "total_goals") == [
        (NUM_FILES, NUM_FILES)
    ]


def test_daily_merge_writes_landing_files_in_small_batches(query, large_files):
    silver = query(
        "daily_silver_merge", landing_files=large_files, day=DAY, run_ts=RUN_TS
    )
    assert collect_sorted(silver, "match_id", "score_home") == [
        (n, 1) for n in range(NUM_FILES)
    ]


@pytest.fixture
def oversized_file(large_files):
    """Return one synthetic 12 MB file with matches throughout. The batch size limit still applies."""
    entries = (
        entry(n, (1, 0), venue=f"Park {n}", note="é" * 125_000)
        for n in range(NUM_FILES)
    )
    return [{**large_files[0], "body": as_json([envelope(*entries)])}]


def test_files_of_any_size_are_written_byte_for_byte(spark, lake, large_files):
    # Synthetic bodies that end at or near a power-of-two boundary, or have characters spanning one.
    bodies = {
        f"plain{size}": "x" * size for size in (0, 1, 2**20 - 1, 2**20, 2**20 + 1)
    }
    bodies["wide"] = "é⚽🥅\r\n" * 600_000
    files_df = make_df(spark, "file_path string, body string", bodies.items()).coalesce(
        1
    )
    assert lake.landing.write_bodies(files_df) == len(bodies)
    written = {
        file.name: file.read_bytes()
        for file in to_local_path(lake.landing.folder).iterdir()
    }
    assert written == {name: body.encode() for name, body in bodies.items()}


def test_daily_merge_writes_oversized_file_in_small_batches(query, oversized_file):
    tables = {
        "landing_files": oversized_file,
        "silver_matches": [match(7), match(NUM_FILES, (3, 3))],
    }
    silver = query("daily_silver_merge", **tables, day=DAY, run_ts=RUN_TS)
    merged = [(n, 1) for n in range(NUM_FILES)]
    assert collect_sorted(silver, "match_id", "score_home") == [*merged, (NUM_FILES, 3)]
