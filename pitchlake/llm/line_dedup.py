"""Cross-document line deduplication using an LSM-style index of sorted line hashes.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

import uuid
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from pitchlake.llm.frames import (
    row_key,
    temp_column_name,
    materialize_to_parquet,
    temp_table_path,
    tidy,
)
from pitchlake.llm.texts import WHITESPACE
from pitchlake.session import overriding

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BUCKETED_READ_CONF = {
    # Expose the sort order of each bucket's file so that sort-merge joins can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Spark 4.1 treats a union of bucketed scans as bucketed, but does not co-locate equal keys.
    "spark.sql.unionOutputPartitioning": "false",
}


class LineIndex:
    """An incremental line index, stored in the workspace as runs of ``(hash, owner, n_docs)``.

    A run is an immutable Parquet table, bucketed and sorted by hash. Each batch adds one run to
    level 0, and ``fanout`` runs at a level are compacted into one at the next. Each batch is
    therefore merge-joined with a logarithmic number of runs, none of which needs a shuffle.

    A line's owner is the largest document id in the first batch that contains it. Entries from
    later batches have a null owner and only add to the line's document count.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark, self._fanout = spark, fanout
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[DataFrame]] = {}

    @property
    def runs(self) -> list[DataFrame]:
        """The runs of all levels."""
        return [run for level in self.levels.values() for run in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` is not yet in the index."""
        for run in self.runs:
            lines = lines.join(run.hint("merge"), "hash", "left_anti")
        return lines

    def add(self, batch: DataFrame) -> None:
        """Index a batch of ``(hash, doc_id)`` rows. Its documents must not be in earlier batches."""
        docs_by_hash = batch.select("hash", "doc_id").distinct().groupBy("hash")
        owners = self.unseen(docs_by_hash.agg(F.max("doc_id").alias("owner")))
        counts = docs_by_hash.agg(F.count("*").alias("n_docs"))
        run = self._write(counts.join(owners.hint("merge"), "hash", "left"))
        for level in count():
            level_runs = self.levels.setdefault(level, [])
            level_runs.append(run)
            if len(level_runs) < self._fanout:
                return
            run = self._write(_merge_runs(self.levels.pop(level)))

    def entries(self, min_docs: int = 1) -> DataFrame:
        """Return one row per line found in at least ``min_docs`` documents. Call ``add`` first."""
        with overriding(self._spark, _BUCKETED_READ_CONF):
            return materialize_to_parquet(
                _merge_runs(self.runs).where(col("n_docs") >= min_docs)
            )

    def _write(self, entries: DataFrame) -> DataFrame:
        # Spark tracks bucketing only for catalog tables. The name is needed just to plan the scan.
        table_name = f"line_run_{uuid.uuid4().hex}"
        writer = entries.repartition(self._buckets, "hash").write.format("parquet")
        with overriding(self._spark, _BUCKETED_READ_CONF):
            writer = writer.bucketBy(self._buckets, "hash").sortBy("hash")
            writer.saveAsTable(table_name, path=temp_table_path(self._spark))
        run = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    entries = reduce(DataFrame.unionByName, runs).groupBy("hash")
    return entries.agg(F.max("owner").alias("owner"), F.sum("n_docs").alias("n_docs"))


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are normalized (trimmed and ASCII-lowercased) and compared
    by 128-bit hash. A normalized line of at least ``min_chars`` code points that occurs in at
    least ``min_docs`` documents is kept only in the one with the largest id, which retains every
    occurrence. Documents are added to a ``LineIndex`` in batches, in descending id order; neither
    ``batches`` nor ``fanout`` affects the result.

    A null or empty text counts as one empty line. Rows with the same id count as one document but
    remain separate rows; a null id sorts lowest. Empty input gives empty output. Other columns
    pass through, and existing columns with an output column's name are replaced.
    """
    return _remove_lines(
        docs, _find_lines_to_drop(docs, min_chars, min_docs, batches, fanout)
    )


@tidy
def _find_lines_to_drop(
    docs: DataFrame, min_chars: int, min_docs: int, batches: int, fanout: int
) -> DataFrame:
    lines = materialize_to_parquet(_hash_lines(docs, min_chars))
    index = LineIndex(docs.sparkSession, fanout)
    for batch_filter in _descending_id_ranges(lines, batches):
        index.add(lines.where(batch_filter))

    # Both sides are unbucketed tables, so AQE can split join partitions skewed by a hot key.
    return (
        lines.join(index.entries(min_docs), "hash")
        .where(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy("key")
        .agg(collect_set("line").alias("lines"))
    )


def _split_text_lines() -> Column:
    return split(coalesce(col("text"), lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed = btrim("content", lit(WHITESPACE))
    # For pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = octet_length("content") == length("content")
    normalized = when(is_ascii, F.lower(trimmed)).otherwise(
        translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        docs.select(row_key().alias("key"), col("doc_id").cast("long"), "text")
        .select(
            "key", "doc_id", posexplode(_split_text_lines()).alias("line", "content")
        )
        .where(length(trimmed) >= min_chars)
        .select("key", "doc_id", "line", unhex(md5(normalized)).alias("hash"))
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the lines into roughly equal batches by descending id."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = lines.agg(percentile_approx("doc_id", quantiles)).first()[0] or [0]
    bounds = sorted(set(bounds), reverse=True)[1:]
    upper_filters = [
        lit(True),
        *(isnull("doc_id") | (col("doc_id") <= bound) for bound in bounds),
    ]
    lower_filters = [*(col("doc_id") > bound for bound in bounds), lit(True)]
    return [upper & lower for upper, lower in zip(upper_filters, lower_filters)]


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    dropped_indices = coalesce(col(dropped_col), array())
    kept_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_indices)
    output_columns = {
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": size(dropped_indices).cast("long"),
        "kept_text": array_join(
            transform(kept_indices, lambda i: col(lines_col)[i]), "\n"
        ),
    }
    return (
        docs.withColumn(key_col, row_key())
        .join(lines_to_drop.toDF(key_col, dropped_col), key_col, "left")
        .withColumn(lines_col, _split_text_lines())
        .withColumns(output_columns)
        .drop(key_col, dropped_col, lines_col)
    )
