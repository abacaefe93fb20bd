"""DataFrame utilities shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.llm.arrays import RaggedArray
from pitchlake.llm.texts import iter_text_batches
from pitchlake.session import new_workspace_path, overriding
from pitchlake.sources.filesystem import Folder

# Maps a batch of texts to output columns, keyed by name, with one value per text.
TextMetricFn = Callable[..., Mapping[str, object]]

_MATERIALIZE_CONF = {
    # Upstream shuffle files are not needed once the table is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_SCRATCH_FOLDER: ContextVar[Folder | None] = ContextVar("scratch", default=None)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def row_key() -> Column:
    """Return a 128-bit hash of id and text, usable as a join key despite null or duplicate ids."""
    return unhex(md5(concat_ws(":", _doc_id_as_string(), "text")))


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of the document id string, modulo ``n_folds``. Null ids map to fold 0."""
    return crc32(_doc_id_as_string()) % n_folds


def _doc_id_as_string() -> Column:
    return coalesce(col("doc_id").cast("string"), lit(""))


def count_chunks(total: int | None, chunk_size: int) -> int:
    """Return the number of chunks of ``chunk_size`` needed to hold ``total``, at least one."""
    return max(1, math.ceil((total or 0) / chunk_size))


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def temp_table_path(spark: SparkSession) -> str:
    """Return a new shared workspace path. Within a ``tidy`` step, it is deleted on step exit."""
    scratch = _SCRATCH_FOLDER.get()
    return (
        f"{scratch.path}/{uuid.uuid4().hex}" if scratch else new_workspace_path(spark)
    )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared workspace and read it back.

    Like a checkpoint, the result is computed once and survives executor loss. It is also
    compressed and allows column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = temp_table_path(spark)
    with overriding(spark, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame step to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        with Folder.temporary(df.sparkSession) as scratch:
            token = _SCRATCH_FOLDER.set(scratch)
            try:
                result = step(df, *args)
            finally:
                _SCRATCH_FOLDER.reset(token)
            return materialize_to_parquet(result)

    return wrapper


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_text_metrics(
    docs: DataFrame,
    metric_fn: TextMetricFn,
    output_schema: str,
    batch_bytes: int = 1 << 20,
    extra_input_col: str | None = None,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``metric_fn`` to batches of texts.

    Only the function's inputs are serialized to Python, and there is no shuffle. If given,
    ``extra_input_col`` is passed to ``metric_fn`` as a second argument and then dropped.
    """
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch, batch_bytes):
                yield pa.record_batch(
                    metric_fn(texts), schema=arrow_schema
                ).to_struct_array()

    def compute_metrics_with_extra_input(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, values in batches:
            for texts in iter_text_batches(batch, batch_bytes):
                batch_values = values[: len(texts)]
                values = values[len(texts) :]
                yield pa.record_batch(
                    metric_fn(texts, batch_values), schema=arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    if extra_input_col:
        metrics_udf = arrow_udf(
            compute_metrics_with_extra_input, spark_schema
        ).asNondeterministic()
        return with_struct_fields(
            docs, metrics_udf(text_bytes(), extra_input_col)
        ).drop(extra_input_col)
    metrics_udf = arrow_udf(compute_metrics, spark_schema).asNondeterministic()
    return with_struct_fields(docs, metrics_udf(text_bytes()))


def cache_per_worker[T](
    spark: SparkSession, build: Callable[[str], T], spec: str
) -> Callable[[], T]:
    """Broadcast ``spec`` and return a getter that caches ``build(spec)`` across a worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"spec": spec})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["spec"])
        return cache["built"]

    return get_or_build
