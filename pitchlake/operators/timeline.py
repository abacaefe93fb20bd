"""Ordered window functions (lag, lead, running sums) that stay parallel under key skew.

A window partitioned by match or team sends all rows of a key to one task. A ``Timeline``
samples its input and splits each skewed key into contiguous slices. Windows run per slice,
and a one-row summary of each slice propagates state across slice boundaries. Sampling only
determines the boundaries: results are exact wherever they fall. Non-skewed keys use a regular
window, with a task count that scales with the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from pitchlake.session import materialize, rows_per_task, estimate_num_tasks

SLICE_COLUMN = "_slice"

# With this many samples per slice, a slice is very unlikely to reach twice its target size.
_SAMPLES_PER_SLICE = 64

# Maximum number of slices for which the slice summaries are broadcast.
_SMALL_SLICE_COUNT = 16_384

# Slicing roughly doubles the cost per row, so a key is only split once it fills this many slices.
_MIN_SLICES_TO_SPLIT = 8

# Approximate number of rows that one task sorts and groups for non-skewed keys.
_SKEW_THRESHOLD_ROWS = 200_000


@dataclass(frozen=True)
class Timeline:
    """Rows sorted by ``order`` within each non-null ``key``. The ordering must have no ties.

    ``sliced`` holds the rows of skewed keys, if any, with an ascending slice number in
    ``SLICE_COLUMN``. ``ordinary`` holds the remaining rows. Unless they are already partitioned
    by key, the first window repartitions them into ``pending_tasks`` partitions.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0
    pending_tasks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        *,
        distinct: bool = False,
        slice_rows: int = 64_000,
    ) -> "Timeline":
        """Build a timeline, splitting skewed keys into slices of about ``slice_rows`` rows.

        Slices grow for very large inputs, bounded by ``rows_per_task``. This counts ``df`` and,
        unless it is small, samples its key and order columns. Sliced rows are read once per
        window and therefore checkpointed, so pass only the required columns. ``distinct`` drops
        exact duplicates.
        """
        row_count = df.count()
        sliced = None
        num_slices = 0
        if plan := _plan_slices(df, row_count, key, order, slice_rows):
            skewed = df.where(plan.is_oversized)
            df = df.where(~plan.is_oversized)
            numbered = (skewed.distinct() if distinct else skewed).withColumn(
                SLICE_COLUMN, plan.slice_number
            )
            sliced = materialize(numbered).repartitionById(plan.slices, SLICE_COLUMN)
            num_slices = plan.slices
        num_tasks = estimate_num_tasks(df.sparkSession, row_count, _SKEW_THRESHOLD_ROWS)
        if not distinct:
            return cls(key, order, df, sliced, num_slices, num_tasks)
        # For non-skewed keys, deduplication and the windows share a single shuffle.
        return cls(
            key, order, df.repartition(num_tasks, key).distinct(), sliced, num_slices
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.per_key(lambda df: df)

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a ``transform`` that processes each key independently.

        Equivalent to ``transform(self.rows)``, but grouping reuses the shuffle of non-skewed keys.
        """
        if self.sliced is None:
            return transform(self.ordinary)
        return transform(self.ordinary).unionByName(
            transform(self.sliced.drop(SLICE_COLUMN))
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``. Subsequent windows see only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_previous(self, name: str, *columns: str) -> "Timeline":
        """Add a struct with ``columns`` from the previous row; null for a key's first row."""
        return self._with_neighbour(name, struct(*columns), lag, max_by)

    def with_next(self, name: str, *columns: str) -> "Timeline":
        """Add a struct with ``columns`` from the next row; null for a key's last row."""
        return self._with_neighbour(name, struct(*columns), lead, min_by)

    def with_running_counts(self, **conditions: Column) -> "Timeline":
        """Add a running count of the rows that satisfy each condition, including the current row."""
        counts = {name: count_if(condition) for name, condition in conditions.items()}

        def build_running_counts(window: WindowSpec) -> dict[str, Column]:
            cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
            return {
                name: count.over(cumulative_window) for name, count in counts.items()
            }

        return self._scan(
            local=build_running_counts,
            summary=counts,
            carry=lambda count, window: F.sum(count).over(window) - count,
            combine=lambda local, carried: local + carried,
        )

    def with_recent(self, name: str, column: str, count: int) -> "Timeline":
        """Add an array of up to ``count`` preceding values of a non-null column, oldest first."""

        def collect_preceding(window: WindowSpec) -> dict[str, Column]:
            values = (
                lag(column, offset).over(window) for offset in range(count, 0, -1)
            )
            return {name: array_compact(array(*values))}

        def take_last(values: Column) -> Column:
            return reverse(F.slice(reverse(values), 1, count))

        return self._scan(
            local=collect_preceding,
            summary={
                name: max_by(array_append(name, col(column)), struct(*self.order))
            },
            carry=lambda tail, window: flatten(
                collect_list(take_last(tail)).over(window.rowsBetween(-count, -1))
            ),
            combine=lambda local, carried: take_last(concat(carried, local)),
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> "Timeline":
        return self._scan(
            local=lambda window: {name: offset_fn(value).over(window)},
            summary={name: boundary_agg(value, struct(*self.order))},
            carry=lambda boundary_value, window: offset_fn(boundary_value).over(window),
            combine=coalesce,
        )

    def _scan(
        self,
        local: Callable[[WindowSpec], dict[str, Column]],
        summary: dict[str, Column],
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Timeline":
        """Add the ``local`` window columns and correct them across slice boundaries.

        Each slice is aggregated to a ``summary`` row. ``carry`` runs a window over each key's
        summaries, and ``combine`` merges its result with the slice-local value.
        """
        key_window = Window.partitionBy(self.key)
        ordinary = self.ordinary
        if self.pending_tasks:
            ordinary = ordinary.repartition(self.pending_tasks, self.key)
        ordinary = ordinary.withColumns(local(key_window.orderBy(*self.order)))
        if self.sliced is None:
            return replace(self, ordinary=ordinary, pending_tasks=0)

        slice_window = Window.partitionBy(self.key, SLICE_COLUMN)
        sliced = self.sliced.withColumns(local(slice_window.orderBy(*self.order)))
        carried = (
            carry(col(name), key_window.orderBy(SLICE_COLUMN)).alias(name)
            for name in summary
        )
        per_slice = (
            sliced.groupBy(self.key, SLICE_COLUMN)
            .agg(*(value.alias(name) for name, value in summary.items()))
            .select(self.key, SLICE_COLUMN, struct(*carried).alias("_carried"))
        )
        if self.slices <= _SMALL_SLICE_COUNT:
            per_slice = broadcast(per_slice)
        joined = sliced.join(per_slice, [self.key, SLICE_COLUMN])
        corrected = {
            name: combine(col(name), col("_carried")[name]) for name in summary
        }
        sliced = joined.withColumns(corrected).drop("_carried")
        return replace(self, ordinary=ordinary, sliced=sliced, pending_tasks=0)


class _SlicePlan(NamedTuple):
    is_oversized: Column
    slice_number: Column
    slices: int


def _plan_slices(
    df: DataFrame, row_count: int, key: str, order: Sequence[str], slice_rows: int
) -> _SlicePlan | None:
    """Detect skewed keys and choose their slice boundaries; return None if no key is skewed."""
    task_rows = rows_per_task(df.sparkSession)
    # Sizes estimated from a sample need a safety margin. Very small slices are counted exactly.
    max_rows = task_rows if task_rows <= _SAMPLES_PER_SLICE else task_rows // 2
    slice_rows = min(max(slice_rows, row_count // _SMALL_SLICE_COUNT), max_rows)
    split_threshold = min(_MIN_SLICES_TO_SPLIT * slice_rows, max_rows)
    if row_count <= split_threshold:
        return None

    # Within a skewed key, place a boundary every ``samples_per_slice`` sampled rows.
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = samples_per_slice / slice_rows
    key_window = Window.partitionBy(key)
    sort_key = struct(key, *order)
    plan_df = (
        df.select(key, *order)
        .sample(fraction=fraction, seed=1)
        .withColumn("_probe", row_number().over(key_window.orderBy(*order)))
        .withColumn("_probes", F.count("*").over(key_window))
        .where(
            (col("_probe") % samples_per_slice == 0)
            & (col("_probes") >= fraction * split_threshold)
        )
        .agg(
            collect_set(key).alias("keys"),
            sort_array(collect_set(sort_key)).alias("cuts"),
        )
    )
    skewed_keys, boundaries_json, num_boundaries = plan_df.select(
        "keys", to_json("cuts"), size("cuts")
    ).first()
    if not skewed_keys:
        return None

    # Embed the boundaries as a literal so that a retried task assigns the same slices.
    boundaries = from_json(lit(boundaries_json), plan_df.schema["cuts"].dataType)
    step_sizes = lit(
        [1 << power for power in reversed(range(num_boundaries.bit_length()))]
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    slice_number = aggregate(step_sizes, lit(0), advance_binary_search)
    return _SlicePlan(col(key).isin(skewed_keys), slice_number, num_boundaries + 1)
