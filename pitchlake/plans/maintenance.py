"""Data repair and maintenance operations for the silver table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from pitchlake.functions.football import FINISHED, has_final_score
from pitchlake.operators.merge import overwrite_day_partitions, upsert
from pitchlake.plans.cleansing import SCORE_FIELDS, get_latest_entries, explode_matches
from pitchlake.plans.gold import derive_from_silver
from pitchlake.session import materialize
from pitchlake.sources.lake import Lake
from pitchlake.sources.leagues import with_league_name
from pitchlake.sources.tables import (
    DayPartitionedTable,
    WriteRejected,
    collect_distinct_days,
)

FILE_BYTES = 128 << 20

# Approximate number of silver rows that fit in a file of FILE_BYTES.
ROWS_PER_FILE = 4_000_000


def repair_late_results(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Backfill missing final scores in silver from bronze, and update gold.

    A match with a late kick-off ends after its day's last extraction, and the next day's run
    filters it out as belonging to another day. Returns the repaired matches.
    """
    final_scores = explode_matches(bronze, SCORE_FIELDS).where(
        isnotnull("file_ts") & has_final_score()
    )
    latest_scores = get_latest_entries(final_scores, ["raw_id"]).selectExpr(
        "raw_id AS match_id", "score_home", "score_away", "source_file"
    )
    pending_matches = lake.silver.read().where(~has_final_score())
    repairs = materialize(
        pending_matches.selectExpr(
            "match_id", "match_day", "status AS old_status"
        ).join(latest_scores, "match_id")
    )
    updates = repairs.drop("old_status", "source_file").withColumn(
        "status", lit(FINISHED)
    )
    upsert(lake.silver, updates, "match_id", derive=derive_from_silver(lake.gold))
    return repairs


def refresh_league_names(lake: Lake, leagues: DataFrame) -> DataFrame:
    """Update league names in silver and gold from ``leagues``, and return the changed matches."""
    base_version = lake.silver.version()
    existing = lake.silver.read().selectExpr(
        "match_id", "competition_code", "match_day", "league_name AS old_league_name"
    )
    renamed = materialize(
        with_league_name(existing, leagues).where(
            "league_name IS DISTINCT FROM old_league_name"
        )
    )
    if days := collect_distinct_days(renamed, col("match_day")):
        refreshed = with_league_name(
            lake.silver.read(days).drop("league_name"), leagues
        )
        overwrite_day_partitions(
            lake.silver, refreshed, days, derive_from_silver(lake.gold), base_version
        )
    return renamed.selectExpr(*existing.columns, "league_name AS new_league_name")


def delete_matches(lake: Lake, matches_to_delete: DataFrame) -> int:
    """Delete ``(match_id, match_day)`` keys from silver, update gold and return the key count."""
    base_version = lake.silver.version()
    delete_keys = materialize(matches_to_delete.select("match_id", "match_day"))
    if days := collect_distinct_days(delete_keys, col("match_day")):
        remaining = lake.silver.read(days).join(delete_keys, "match_id", "anti")
        overwrite_day_partitions(
            lake.silver, remaining, days, derive_from_silver(lake.gold), base_version
        )
    return delete_keys.count()


def compact_to_size(
    table: DayPartitionedTable, target_file_bytes: int = FILE_BYTES
) -> None:
    """Compact any table into files of about ``target_file_bytes``, using its average row size."""
    base_version, df = table.version(), table.read()
    file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    rows_per_byte = file_stats.agg(F.sum("count") / F.sum("file_size")).first()[0] or 1
    compact(table, df, math.ceil(target_file_bytes * rows_per_byte), base_version)


def compact(
    table: DayPartitionedTable,
    df: DataFrame,
    rows_per_file: int = ROWS_PER_FILE,
    base_version: str | None = None,
) -> None:
    """Overwrite ``table`` with ``df`` in as few files per partition as ``rows_per_file`` allows.

    ``df`` is usually the table's own data. The staged files are published only if every
    partition's row count and checksum match those of ``df``.
    """
    day_column = table.day_column
    base_version = base_version or table.version()
    partition_stats = materialize(_compute_partition_checksums(df, day_column))
    # There is only one row per day, so this is small enough to collect here and broadcast below.
    expected_stats = partition_stats.collect()
    file_counts = partition_stats.select(
        day_column, ceil(col("rows") / rows_per_file).alias("_files")
    )

    # Assign a day's files to consecutive tasks. With hash partitioning, two could collide in
    # the same task and be written as one file.
    min_files = math.ceil(sum(stats.rows for stats in expected_stats) / rows_per_file)
    num_tasks = max(min_files, table.spark.sparkContext.defaultParallelism)
    file_index = pmod(xxhash64(*df.columns), col("_files"))
    task_id = pmod(F.hash(day_column) + zeroifnull(file_index), lit(num_tasks)).cast(
        "int"
    )
    repartitioned = df.join(broadcast(file_counts), day_column, "left").repartitionById(
        num_tasks, task_id
    )

    staged = table.stage(repartitioned.select(*df.columns), base_version)
    if set(_compute_partition_checksums(staged.read(), day_column).collect()) != set(
        expected_stats
    ):
        raise WriteRejected(f"Compaction would change the rows of {table.folder.path}.")
    staged.publish()


def _compute_partition_checksums(df: DataFrame, day_column: str) -> DataFrame:
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    return df.groupBy(day_column).agg(
        count("*").alias("rows"), checksum.alias("checksum")
    )


def describe_partitions(silver: DayPartitionedTable) -> DataFrame:
    """Return summary statistics and the data file count for each silver partition."""
    file_stats = (
        silver.read()
        .groupBy("match_day", "_metadata.file_path")
        .agg(
            count("*").alias("matches"),
            expr("count(score_home, score_away) AS scored_matches"),
            F.min("match_id").alias("min_match_id"),
            F.max("match_id").alias("max_match_id"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
    )
    return file_stats.groupBy("match_day").agg(
        F.sum("matches").alias("matches"),
        F.sum("scored_matches").alias("scored_matches"),
        F.min("min_match_id").alias("min_match_id"),
        F.max("max_match_id").alias("max_match_id"),
        F.max("last_ingestion_ts").alias("last_ingestion_ts"),
        count("*").alias("data_files"),
    )
