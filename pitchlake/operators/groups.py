"""Per-group operations that avoid shuffling all of a group's rows into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

_NUM_SALTS = 1024


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so a hot key sends only a few rows per task through
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Nulls rank lowest."""
    return top_per_key(
        df, keys, [desc(column) for column in version_cols], 1, "_place"
    ).drop("_place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """Add group aggregates to every row, each given as ``name=(F.sum | F.min | F.max, value)``.

    Groups are salted by ``spread_by``, a column that varies within each group. Only partial
    aggregates are combined per group, then joined back on key and salt. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return join_null_safe(salted, group_aggs, [*keys, "_salt"]).drop("_salt")


def with_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``score_cols``. Ties share a rank, as in SQL ``RANK``.

    Only a group's distinct scores are sorted, and small integer scores have low cardinality
    regardless of group size. ``df`` is read twice.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(desc, score_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(preceding_window)) + 1).cast("int")
    ranks = (
        df.groupBy(*keys, *score_cols)
        .count()
        .select(*keys, *score_cols, rank.alias(rank_col))
    )
    return join_null_safe(df, ranks, [*keys, *score_cols])


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    band_width: int = 65_536,
) -> DataFrame:
    """Compute an integer column's median per key, averaging the middle two values for even counts.

    A histogram with buckets of ``band_width`` values locates the median, so only the one or two
    buckets that contain it are sorted. ``df`` is read twice.
    """
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(value_col) / band_width))
    )
    group_window = Window.partitionBy(*keys)

    def contains_median(rows_before: Column, row_count: Column) -> Column:
        return col("_total").between(2 * rows_before, 2 * (rows_before + row_count))

    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn(
            "_before", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .where(contains_median(col("_before"), col("_size")))
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_null_safe(value_counts, median_buckets, [*keys, "_band"])
        .withColumn("_before", col("_before") + running_count - col("_rows"))
        .where(contains_median(col("_before"), col("_rows")))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
