"""Interval joins on event time."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pitchlake.functions.clock import time_bucket, add_seconds
from pitchlake.session import materialize, rows_per_task


def join_within(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` where the later event is 0 to ``seconds`` after the earlier one, inclusive.

    ``time_cols`` names the timestamp columns of ``earlier`` and ``later``, which may share no
    column except ``key``. ``how`` is ``inner`` or ``left``. Time is bucketed into intervals of
    ``seconds``, and each earlier row is compared only with its own bucket and the next. This
    spreads a hot key across many tasks and avoids a per-key cross join. Earlier rows in a skewed
    bucket are also salted, so that its output pairs are produced by many tasks.
    """
    start, end = map(col, time_cols)
    end_bucket = time_bucket(end, seconds)
    left = earlier.withColumn("_period", time_bucket(start, seconds))
    right = later.withColumn("_period", explode(array(end_bucket, end_bucket - 1)))

    join_keys, rows_per_salt = [key, "_period"], math.isqrt(
        rows_per_task(earlier.sparkSession)
    )
    required_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    skewed_buckets = materialize(
        left.groupBy(*join_keys).agg(required_salts).where("_salts > 1")
    )
    if not skewed_buckets.isEmpty():
        num_salts = coalesce("_salts", lit(1))
        row_salt = pmod(xxhash64(*earlier.columns), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        left = left.join(skewed_buckets, join_keys, "left").withColumn(
            "_salt", row_salt
        )
        right = right.join(skewed_buckets, join_keys, "left").withColumn(
            "_salt", explode(all_salts)
        )
        join_keys = [*join_keys, "_salt"]

    right_aliases = {name: f"_later_{name}" for name in join_keys}
    conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    conditions.append(end.between(start, add_seconds(start, seconds)))
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return joined.select(*earlier.columns, *later.drop(key).columns)
