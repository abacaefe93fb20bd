"""Sandbox lakes restored from a snapshot, for running jobs without modifying live tables."""

from typing import Literal

from pitchlake.plans.bronze import with_lineage
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.session import new_workspace_path, run_concurrently
from pitchlake.sources.filesystem import tune_for_small_files
from pitchlake.sources.lake import Lake
from pitchlake.sources.snapshot import Snapshot

Layer = Literal["landing", "bronze", "silver", "gold", "exported_gold"]


def restore(snapshot: Snapshot, lake: Lake, *layers: Layer) -> None:
    """Restore the given snapshot layers into ``lake`` concurrently.

    If the snapshot is a lake, ``gold`` is copied from it. For a folder of exports, ``gold`` is
    derived from silver so that the two start out consistent, while ``exported_gold`` restores
    the gold table as written by the daily runs.
    """
    writers = {
        "landing": lambda: lake.landing.write_bodies(snapshot.landing_files),
        "bronze": lambda: lake.bronze.overwrite(with_lineage(snapshot.bronze)),
        "silver": lambda: lake.silver.overwrite(snapshot.silver),
        "gold": lambda: lake.gold.overwrite(
            snapshot.gold
            if snapshot.served_lake
            else compute_daily_stats(snapshot.silver)
        ),
        "exported_gold": lambda: lake.gold.overwrite(snapshot.gold),
    }
    with tune_for_small_files(snapshot.spark):
        run_concurrently(snapshot.spark, *(writers[layer] for layer in layers))


def create_sandbox(snapshot: Snapshot, *layers: Layer) -> Lake:
    """Create a lake in the shared workspace containing only the given snapshot layers."""
    lake = Lake.at(snapshot.spark, new_workspace_path(snapshot.spark))
    restore(snapshot, lake, *layers)
    return lake
