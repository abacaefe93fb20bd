"""Bronze layer: raw envelopes with source file lineage, partitioned by file day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    struct,
    zeroifnull,
)

from pitchlake.functions.clock import utc_literal
from pitchlake.functions.file_names import parse_file_timestamp
from pitchlake.operators.groups import top_per_key
from pitchlake.session import cached, materialize, estimate_num_tasks
from pitchlake.sources.filesystem import tune_for_small_files
from pitchlake.sources.landing import parse_files
from pitchlake.sources.tables import Day, DayPartitionedTable, collect_distinct_days

# Deduplication key: identifies an envelope across repeated loads of its file.
ENVELOPE_KEY = ("source_file", "envelope_position", "competition_code")

# Approximate number of entries (envelopes plus their nested matches) sorted per task.
_ENTRIES_PER_TASK = 200_000


def with_lineage(bronze: DataFrame) -> DataFrame:
    """Add the timestamp and day of each row's source file.

    For legacy data, missing ``envelope_position`` and ``corrupt_body`` columns are added as nulls.
    """
    optional_columns = {"envelope_position": "int", "corrupt_body": "string"}
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in optional_columns.items()
        if name not in bronze.columns
    }
    timestamped = bronze.withColumns(
        {**missing_columns, "file_ts": parse_file_timestamp(col("source_file"))}
    )
    return timestamped.withColumn("file_day", col("file_ts").cast("date"))


def filter_timestamped_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the parsed files whose name has a run timestamp, with any ``extra_columns``."""
    parsed = parse_files(files).where("file_ts IS NOT NULL")
    return parsed.selectExpr(
        "file_path AS source_file",
        "file_ts",
        "CAST(file_ts AS date) AS file_day",
        "envelopes",
        "IF(is_malformed, body, NULL) AS corrupt_body",
        *extra_columns,
    )


def build_bronze_rows(timestamped_files: DataFrame, run_ts: datetime) -> DataFrame:
    """Explode the output of ``filter_timestamped_files`` into one row per envelope.

    Each malformed file produces one row with its raw text.
    """
    return (
        timestamped_files.select(
            "*", posexplode_outer("envelopes").alias("offset", "envelope")
        )
        .where("offset IS NOT NULL OR corrupt_body IS NOT NULL")
        .select(
            "envelope.*",
            utc_literal(run_ts).alias("ingestion_ts"),
            "source_file",
            expr("offset + 1 AS envelope_position"),
            "corrupt_body",
            "file_ts",
            "file_day",
        )
    )


def append_new_files(
    bronze: DayPartitionedTable,
    timestamped_files: DataFrame,
    run_ts: datetime,
    days: Sequence[Day],
) -> None:
    """Append the ``timestamped_files`` that are not yet in bronze's ``days`` partitions."""
    since = bronze.version()
    bronze.append(
        build_bronze_rows(_filter_new_files(bronze, timestamped_files, days), run_ts),
        since,
    )


def ingest_missing_files(
    bronze: DayPartitionedTable, files: DataFrame, run_ts: datetime
) -> None:
    """Backfill bronze from a full landing folder, most of which is usually already ingested.

    Missing files are identified by name, and only those are parsed. The names are cached and
    counted first, so that Spark broadcasts a short list instead of shuffling every file body.
    """
    since = bronze.version()
    missing_paths = _filter_new_files(
        bronze, files.selectExpr("file_path AS source_file")
    )
    with tune_for_small_files(bronze.spark), cached(missing_paths):
        if missing_paths.count():
            new_files = files.join(missing_paths.toDF("file_path"), "file_path", "semi")
            bronze.append(
                build_bronze_rows(filter_timestamped_files(new_files), run_ts), since
            )


def _filter_new_files(
    bronze: DayPartitionedTable, files: DataFrame, days: Sequence[Day] | None = None
) -> DataFrame:
    if not bronze.exists():
        return files
    return files.join(
        bronze.read(days).select("source_file").distinct(), "source_file", "anti"
    )


def deduplicate_envelopes(bronze: DayPartitionedTable) -> DataFrame:
    """Keep the first load of each envelope, rewriting only the partitions that have duplicates.

    Returns one row per retained envelope, with its duplicate count in ``removed_rows``.
    """
    load_metadata = struct(
        "ingestion_ts",
        "extraction_date",
        "season",
        array_size("matches.id").alias("match_count"),
    )
    entry_count = F.sum(1 + zeroifnull(array_size("matches.id"))).alias("entries")
    envelope_stats = materialize(
        with_lineage(bronze.read())
        .groupBy("file_day", *ENVELOPE_KEY)
        .agg(
            F.min(load_metadata).alias("first"),
            (count("*") - 1).alias("removed_rows"),
            entry_count,
        )
    )
    if days := collect_distinct_days(
        envelope_stats.where("removed_rows > 0"), col("file_day")
    ):
        since = bronze.version()
        loads = with_lineage(bronze.read(days))
        total_entries = (
            bronze.on_days(envelope_stats, days).agg(F.sum("entries")).first()[0]
        )
        # Without this shuffle each scan task would sort all the nested matches of its split.
        loads = loads.repartition(
            estimate_num_tasks(bronze.spark, total_entries, _ENTRIES_PER_TASK),
            *ENVELOPE_KEY,
        )
        deduplicated = top_per_key(
            loads, ENVELOPE_KEY, ["ingestion_ts"], 1, "load"
        ).drop("load")
        bronze.replace_days(deduplicated, days, since)
    return envelope_stats.select(
        "source_file",
        "competition_code",
        "first.extraction_date",
        "first.season",
        "first.ingestion_ts",
        "first.match_count",
        "removed_rows",
    )
