"""Readers for a corpus folder's Parquet tables: ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.filesystem import Folder

# Default Parquet row group size. A row group is the smallest unit of input for a task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if a few small files would leave most cores idle."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > parallelism:
        return docs
    is_small = (
        Folder(spark, folder).size("documents.parquet")
        <= parallelism * _ROW_GROUP_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs
