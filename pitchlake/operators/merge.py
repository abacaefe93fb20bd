"""Upsert and replace operations that rewrite only the affected files or partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pitchlake.operators.groups import join_null_safe
from pitchlake.session import cached, rows_per_task
from pitchlake.sources.tables import (
    FILE_COLUMN,
    Day,
    DayPartitionedTable,
    WriteRejected,
    empty_dataframe,
)

# Callback that refreshes a derived table from the full contents of the given day partitions.
DeriveDays = Callable[[DataFrame, Sequence[Day]], None]

# Maximum size, in 64-bit words, of the bitmap that prefilters target keys for a large source.
_BITMAP_WORDS = 1 << 22


@dataclass(frozen=True)
class MergeCounts:
    """Counts of source rows that a merge inserted, updated or skipped as outdated."""

    inserted: int = 0
    updated: int = 0
    outdated: int = 0


def read_or_empty(
    table: DayPartitionedTable,
    template_df: DataFrame,
    days: Sequence[Day] | None = None,
) -> DataFrame:
    """Read the table with at least the columns of ``template_df``; empty if it does not exist."""
    if not table.exists():
        return empty_dataframe(table.spark, template_df.schema)
    return _add_missing_columns(template_df, table.read(days))


def _add_missing_columns(template_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.unionByName(
        empty_dataframe(template_df.sparkSession, template_df.schema),
        allowMissingColumns=True,
    )


def upsert(
    table: DayPartitionedTable,
    source: DataFrame,
    key: str,
    *,
    only_if: Column | None = None,
    derive: DeriveDays | None = None,
) -> MergeCounts:
    """Upsert ``source`` on ``key``: update matched rows, insert the rest and delete nothing.

    Source values overwrite target values, including with nulls. Target-only columns keep their
    values, and source-only columns are added. A row whose day changes moves to the new partition.
    A source with null or duplicate keys is rejected.

    ``only_if`` is the update condition for matched rows; it references columns as ``new.<column>``
    and ``old.<column>``. For ``derive``, see ``overwrite_day_partitions``.
    """
    update_condition = lit(True) if only_if is None else only_if
    since = table.version()
    with cached(source):
        source_stats = _validate_source(source, key, table.day_column)
        updated, outdated, old_days, files = _find_matched_rows(
            table, source, key, source_stats, update_condition
        )
        counts = MergeCounts(source_stats.rows - updated - outdated, updated, outdated)
        if not (counts.inserted or counts.updated):
            table.widen(source.schema)
        elif derive:
            days = sorted({*source_stats.days, *old_days})
            merged = _merge_rows(
                read_or_empty(table, source, days), source, key, update_condition
            )
            overwrite_day_partitions(table, merged, days, derive, since)
        elif files:
            target = _add_missing_columns(source, table.read_files(files))
            table.replace_files(
                _merge_rows(target, source, key, update_condition), files, since, key
            )
        else:
            table.replace_files(source, [], since, key)
    return counts


def _validate_source(source: DataFrame, key: str, day_column: str) -> Row:
    """Validate the source's keys and days, and return its row count, days and key range."""
    per_key = source.groupBy(key).agg(
        count("*").alias("_rows"), F.max(day_column).alias("_day")
    )
    stats = per_key.selectExpr(
        f"count_if({key} IS NULL OR _rows > 1) AS bad_keys",
        "count_if(_day IS NULL) AS without_day",
        "count(*) AS rows",
        "CAST(collect_set(_day) AS array<string>) AS days",
        f"min({key}) AS least_key",
        f"max({key}) AS greatest_key",
    ).first()
    if stats.bad_keys:
        raise WriteRejected(
            f"The source has {stats.bad_keys} null or repeated values of {key}."
        )
    if stats.without_day:
        raise WriteRejected(
            f"The source has {stats.without_day} rows without {day_column}."
        )
    return stats


def _find_matched_rows(
    table: DayPartitionedTable,
    source: DataFrame,
    key: str,
    source_stats: Row,
    update_condition: Column,
) -> tuple[int, int, list[Day], list[str]]:
    """Return the counts of matched target rows to update and to skip, plus their days and files.

    This is the only full table scan. It reads little more than the key and avoids shuffling all
    target keys: a small source is broadcast, and a larger one prefilters them with a bitmap.
    """
    if not source_stats.rows or not table.exists():
        return 0, 0, [], []
    in_range = col(key).between(source_stats.least_key, source_stats.greatest_key)
    target = _add_missing_columns(source, table.read(with_file=True)).where(in_range)
    if source_stats.rows <= rows_per_task(table.spark):
        source = broadcast(source)
    else:
        target = prefilter_by_key_bitmap(
            target, source, key, min(source_stats.rows, _BITMAP_WORDS)
        )
    return (
        target.alias("old")
        .join(source.alias("new"), key)
        .agg(
            count_if(update_condition),
            count("*") - count_if(update_condition),
            collect_set(f"old.{table.day_column}").cast("array<string>"),
            collect_set(FILE_COLUMN),
        )
        .first()
    )


def prefilter_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, words: int
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    The keys are hashed into a broadcast bitmap; ``words`` is its size in 64-bit words.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(words))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), F.hash(key))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "semi")


def _merge_rows(
    target: DataFrame, source: DataFrame, key: str, update_condition: Column
) -> DataFrame:
    """Merge with a single full outer join. ``target`` must have all columns of ``source``."""
    new_key = col(f"new.{key}")
    old_key = col(f"old.{key}")
    use_source = new_key.isNotNull() & (old_key.isNull() | update_condition)

    def merge_column(name: str) -> Column:
        old = col(f"old.{name}")
        return (
            when(use_source, col(f"new.{name}")).otherwise(old)
            if name in source_columns
            else old
        )

    source_columns = set(source.columns)
    joined = source.alias("new").join(target.alias("old"), new_key == old_key, "full")
    return joined.select(*(merge_column(name).alias(name) for name in target.columns))


def overwrite_day_partitions(
    table: DayPartitionedTable,
    df: DataFrame,
    days: Sequence[Day],
    derive: DeriveDays,
    since: str,
) -> None:
    """Overwrite the ``days`` partitions with ``df`` and refresh derived data through ``derive``.

    ``derive`` runs on the staged rows before they are published. In the opposite order, a retry
    after a failure between the two steps would detect no changes and leave derived data stale.
    """
    staged = table.stage_days(df, days, since)
    derive(staged.read(), days)
    staged.publish()


def replace_where(table: DayPartitionedTable, df: DataFrame, condition: Column) -> None:
    """Replace the target rows that satisfy ``condition`` with ``df``.

    The write is rejected if any new row fails the condition, since a rerun would duplicate it.
    """
    in_scope = condition.eqNullSafe(True)
    since = table.version()
    with cached(df):
        replaced = read_or_empty(table, df).where(condition)
        partition_checks = (
            replaced.unionByName(df, allowMissingColumns=True)
            .groupBy(col(table.day_column).cast("string"))
            .agg(bool_and(in_scope))
            .collect()
        )
        if not all(is_valid for _, is_valid in partition_checks):
            raise WriteRejected(f"Some new rows do not meet {condition}.")
        days = [day for day, _ in partition_checks]
        unmatched = read_or_empty(table, df, days).where(~in_scope)
        table.replace_days(
            unmatched.unionByName(df, allowMissingColumns=True), days, since
        )


def replace_groups(
    table: DayPartitionedTable,
    df: DataFrame,
    groups: DataFrame,
    days: Sequence[Day],
    since: str | None = None,
) -> None:
    """Within ``days``, replace the target rows whose keys appear in ``groups`` with ``df``.

    Only files that contain matching rows are rewritten.
    """
    since = since or table.version()
    keys = groups.columns
    files = []
    df = table.on_days(df, days)
    if table.exists():
        matched = join_null_safe(table.read(days, with_file=True), groups, keys, "semi")
        files = matched.agg(collect_set(FILE_COLUMN)).first()[0]
        unmatched = join_null_safe(table.read_files(files), groups, keys, "anti")
        df = unmatched.unionByName(df, allowMissingColumns=True)
    table.replace_files(df, files, since, *keys)
