"""Spark session utilities and the shared folder for checkpoints and intermediate tables."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Match rows are narrow and compress well, so size-based partitioning underestimates their cost.
FINE_GRAINED_TASKS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}

RECOMMENDED_SETTINGS = {
    **FINE_GRAINED_TASKS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up this session's checkpoints once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Config key for the maximum rows per task, above which operators split the work.
ROWS_PER_TASK_SETTING = "spark.pitchlake.rowsPerTask"


def build_session(
    app_name: str = "pitchlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the value of ``ROWS_PER_TASK_SETTING``, which affects query plans but not results."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "1000000"))


def estimate_num_tasks(spark: SparkSession, rows: int, max_rows_per_task: int) -> int:
    """Estimate the task count for ``rows`` rows, rounded up to a multiple of the core count.

    Each task gets at most about ``max_rows_per_task`` rows. Spark sizes tasks by compressed
    bytes, which is a poor predictor of the memory needed for sorting.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / (max_rows_per_task * cores)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder for as long as it runs.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="pitchlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for one run's files."""
    return f"{get_shared_folder(spark)}/pitchlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of the block. Safe to nest."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous session config on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like ``overriding``, but apply only the ``settings`` not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overriding(spark, defaults)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
