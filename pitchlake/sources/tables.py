"""Tables stored as plain folders of Parquet files, with crash-safe writes.

Spark's overwrite modes delete the old files before the new ones are in place, so an interrupted
write can lose rows. Its append mode commits the leftovers of a killed job, which duplicates rows.
Here every write is staged in ``_writes/<id>/new`` first. ``_pending.json`` then records the
pending commit, the replaced files move to ``_writes``, and the staged files move into the table.
The next job to use the table completes any interrupted commit.

A table supports one writer at a time. Each completed commit leaves a commit marker, and a write
is rejected if the marker has changed since its rows were read (optimistic concurrency control).
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from threading import RLock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StructType

from pitchlake.session import new_workspace_path
from pitchlake.sources.filesystem import Folder, tune_for_small_files

# A date, an ISO date string, or None for the null partition.
Day = date | str | None

# Column holding each row's source file path, relative to the table root.
FILE_COLUMN = "_file"

_SCHEMA_FILE = "_schema.json"
_COMMIT_MARKER_PREFIX = "_done-"
_STAGING_FOLDER = "_writes"
_PENDING_COMMIT_FILE = "_pending.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On mounted disks Hadoop writes a checksum file per data file. Parquet has its own checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Per-table locks that serialize commits across the threads of one process.
_SWAP_LOCKS: dict[str, RLock] = defaultdict(RLock)


class WriteRejected(ValueError):
    """The write failed validation. The table is unchanged."""


class WriteConflict(WriteRejected):
    """A concurrent writer modified the table. The job should be retried."""


class NotATable(ValueError):
    """The folder's contents do not match the expected table layout. It is left unchanged."""


class TableBusy(RuntimeError):
    """A commit is in progress. The read should be retried."""


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[Day]:
    """Collect a date column's distinct values. The date range bounds the result size."""
    days_df = df.select(day_col.alias("day")).distinct()
    return [row[0] for row in days_df.selectExpr("string(day)").collect()]


def expand_days(days: Iterable[Day], *, before: int = 0, after: int = 0) -> list[Day]:
    """Return ``days`` plus the given number of calendar days before and after each."""
    offsets = [timedelta(offset) for offset in range(-before, after + 1)]
    return sorted(
        {date.fromisoformat(str(day)) + offset for day in days for offset in offsets}
    )


class Table:
    """An unpartitioned table that only supports full overwrites.

    Use ``read_only`` in processes that run concurrently with the writer. Their reads raise
    ``TableBusy`` during a commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        format: str = "parquet",
        read_only: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._name_prefix = "part-"
        self._format = format
        self._read_only = read_only

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.schema() is not None

    def schema(self) -> StructType | None:
        """Return the schema merged across writes, or None if the table does not exist."""
        self._complete_swap()
        if self.folder.exists(_SCHEMA_FILE):
            return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))
        if self._data_names():
            return self.spark.read.load(
                self.folder.path, self._format, mergeSchema=True
            ).schema
        return None

    def version(self) -> str:
        """Return the latest commit marker.

        Call this before reading, and pass the result as ``expected_version`` when writing.
        """
        self._complete_swap()
        return _latest_commit_marker(self.folder.children())

    def spent_folders(self, before: date) -> list[str]:
        """List the staging folders of writes started before a UTC date. They hold no live data."""
        self._complete_swap()
        names = sorted(
            name
            for name in self.folder.children(_STAGING_FOLDER)
            if name < f"{before:%Y%m%d}"
        )
        return [f"{self.folder.path}/{_STAGING_FOLDER}/{name}" for name in names]

    def read(self) -> DataFrame:
        """Read all rows. Columns missing from older files are read as null."""
        return self._load(self._required_schema())

    def overwrite(self, df: DataFrame, expected_version: str | None = None) -> None:
        """Create or fully overwrite the table with ``df``."""
        self.stage(df, expected_version).publish()

    def stage(
        self, df: DataFrame, expected_version: str | None = None
    ) -> "StagedWrite":
        """Stage ``df`` for a full overwrite, without repartitioning it."""
        self._require_writable()
        expected_version = expected_version or self.version()
        return self._stage(
            df, df.schema.toNullable(), self._data_names(), expected_version
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._require_writable()
        return df.write.format(self._format).options(**_WITHOUT_CHECKSUM_FILES)

    def _require_writable(self) -> None:
        if self._read_only:
            raise WriteRejected(f"{self.folder.path} was opened for reading only.")

    def _required_schema(self) -> StructType:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.folder.path}.")
        return schema

    def _data_names(self, subfolder: str = "") -> set[str]:
        """List data files or partition folders. Raise on other entries, which imply a wrong path."""
        names = {
            name for name in self.folder.children(subfolder) if name[0] not in "._"
        }
        if unexpected := [
            name for name in names if not name.startswith(self._name_prefix)
        ]:
            raise NotATable(
                f"{self.folder.path} holds {min(unexpected)}, which is not of this table."
            )
        return names

    def _load(
        self,
        schema: StructType,
        subfolder: str = "",
        names: Iterable[str] = ("",),
        with_file: bool = False,
    ) -> DataFrame:
        base_path = f"{self.folder.path}/{subfolder}"
        paths = [f"{base_path}/{name}" for name in sorted(names)]
        if paths:
            with tune_for_small_files(self.spark):
                df = self.spark.read.load(
                    paths, self._format, schema, basePath=base_path
                )
            file_col = substring_index("_metadata.file_path", "/", -2)
        else:
            df = empty_dataframe(self.spark, schema)
            file_col = lit("")
        return df.select(
            *schema.names, *([file_col.alias(FILE_COLUMN)] if with_file else [])
        )

    def _stage(
        self,
        df: DataFrame,
        schema: StructType,
        replaced: set[str],
        expected_version: str,
    ) -> "StagedWrite":
        staging_path = _new_staging_path()
        with tune_for_small_files(self.spark):
            self._writer(df).save(f"{self.folder.path}/{staging_path}/new")
        return StagedWrite(
            self,
            staging_path,
            schema,
            self._data_names(f"{staging_path}/new"),
            replaced,
            expected_version,
        )

    def _publish(self, staged: "StagedWrite") -> None:
        self._require_writable()
        with _SWAP_LOCKS[self.folder.path]:
            entries = self.folder.children()
            schema_json = staged.schema.json()
            if (
                _PENDING_COMMIT_FILE in entries
                or _latest_commit_marker(entries) != staged.since
            ):
                raise WriteConflict(
                    f"{self.folder.path} has changed since it was read."
                )
            replaced = staged.replaced | {staged.since}
            if (
                _SCHEMA_FILE not in entries
                or self.folder.read_text(_SCHEMA_FILE) != schema_json
            ):
                self.folder.write_text(f"{staged.work}/new/{_SCHEMA_FILE}", schema_json)
                replaced = replaced | {_SCHEMA_FILE}
            to_remove = sorted(
                name for name in replaced if name.split("/")[0] in entries
            )
            manifest = {"work": staged.work, "replaced": to_remove}
            self.folder.write_text(f"{staged.work}/swap.json", json.dumps(manifest))
            self.folder.move(f"{staged.work}/swap.json", _PENDING_COMMIT_FILE)
            self._complete_swap()

    def _complete_swap(self) -> None:
        """Complete the pending commit, if any. Idempotent, even after a partial folder move.

        All old files are moved out before any new file is moved in, so the two are never confused.
        """
        with _SWAP_LOCKS[self.folder.path]:
            if not self.folder.exists(_PENDING_COMMIT_FILE):
                return
            if self._read_only:
                raise TableBusy(f"{self.folder.path} is in the middle of a write.")
            manifest = json.loads(self.folder.read_text(_PENDING_COMMIT_FILE))
            staging_path = manifest["work"]
            if manifest["replaced"] and not self.folder.exists(
                f"{staging_path}/cleared"
            ):
                archive_path = f"{staging_path}/old-{uuid.uuid4().hex[:8]}"
                for parent, names in _group_by_parent(manifest["replaced"]).items():
                    to_remove = self.folder.children(parent) & names
                    self.folder.move_all(to_remove, parent, f"{archive_path}/{parent}")
                self.folder.create(f"{staging_path}/cleared")
            self.folder.move_all(
                self.folder.children(f"{staging_path}/new"), f"{staging_path}/new", ""
            )
            self.folder.move(
                _PENDING_COMMIT_FILE,
                staging_path.replace(f"{_STAGING_FOLDER}/", _COMMIT_MARKER_PREFIX),
            )


class DayPartitionedTable(Table):
    """A table partitioned by day, so each day can be read and overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, day_column: str = "match_day", **options
    ):
        super().__init__(spark, path, **options)
        self.day_column = day_column
        self._name_prefix = f"{day_column}="

    def days(self) -> list[Day]:
        """List the days that have data, oldest first."""
        self._required_schema()
        days = sorted(
            name.removeprefix(self._name_prefix) for name in self._data_names()
        )
        return [None if day == _NULL_PARTITION else day for day in days]

    def days_from(self, start_day: Day) -> list[Day]:
        """List the days with data on or after ``start_day``. Empty if ``start_day`` is None."""
        return [
            day for day in self.days() if start_day and day and day >= str(start_day)
        ]

    def read(
        self, days: Iterable[Day] | None = None, *, with_file: bool = False
    ) -> DataFrame:
        """Read all rows, or only those for ``days`` without listing files in other partitions."""
        schema = self._required_schema()
        partitions = [""] if days is None else self._names(days) & self._data_names()
        return self._load(schema, names=partitions, with_file=with_file)

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given files, identified by relative path as in ``FILE_COLUMN``."""
        return self._load(self._required_schema(), names=files)

    def overwrite(self, df: DataFrame, expected_version: str | None = None) -> None:
        """Create or fully overwrite the table with ``df``."""
        super().overwrite(self._arranged(df), expected_version)

    def append(self, df: DataFrame, expected_version: str | None = None) -> None:
        """Append ``df`` atomically: an interrupted write adds all rows or none."""
        self.replace_files(df, [], expected_version)

    def replace_files(
        self,
        df: DataFrame,
        files: Iterable[str],
        expected_version: str | None = None,
        *order: str,
    ) -> None:
        """Replace ``files`` with ``df``, which may span any days, sorted by ``order`` within each."""
        expected_version = expected_version or self.version()
        schema = _merge_schemas(self.schema(), df.schema)
        replaced = set()
        for partition, names in _group_by_parent(files).items():
            covers_partition = all(
                name in names or name[0] in "._"
                for name in self.folder.children(partition)
            )
            replaced |= (
                {partition}
                if covers_partition
                else {f"{partition}/{name}" for name in names}
            )
        sorted_df = self._arranged(df).sortWithinPartitions(self.day_column, *order)
        self._stage(sorted_df, schema, replaced, expected_version).publish()

    def widen(self, incoming_schema: StructType) -> None:
        """Add any missing columns from ``incoming_schema``, creating the table if needed."""
        expected_version = self.version()
        current_schema = self.schema()
        merged_schema = _merge_schemas(current_schema, incoming_schema)
        if merged_schema != current_schema:
            StagedWrite(
                self, _new_staging_path(), merged_schema, set(), set(), expected_version
            ).publish()

    def replace_days(
        self, df: DataFrame, days: Iterable[Day], expected_version: str | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Days absent from ``df`` are emptied."""
        self.stage_days(df, days, expected_version).publish()

    def stage_days(
        self, df: DataFrame, days: Iterable[Day], expected_version: str | None = None
    ) -> "StagedWrite":
        """Stage ``df`` to overwrite ``days``. Reject the write if it has rows for other days."""
        expected_version = expected_version or self.version()
        schema = _merge_schemas(self.schema(), df.schema)
        staged = self._stage(
            self._arranged(df), schema, self._names(days), expected_version
        )
        if unexpected := staged.written - staged.replaced:
            raise WriteRejected(
                f"Rows lie outside the replaced days, in {sorted(unexpected)}."
            )
        return staged

    def on_days(self, df: DataFrame, days: Iterable[Day]) -> DataFrame:
        """Filter ``df`` to the rows that belong in the partitions for ``days``."""
        partition_value = coalesce(
            col(self.day_column).cast("string"), lit(_NULL_PARTITION)
        )
        return df.where(
            partition_value.isin([str(day or _NULL_PARTITION) for day in days])
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by day: small partitions get one file, and large ones are split across tasks."""
        return df.hint("rebalance", self.day_column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).partitionBy(self.day_column)

    def _names(self, days: Iterable[Day]) -> set[str]:
        return {f"{self._name_prefix}{day or _NULL_PARTITION}" for day in days}


@dataclass(frozen=True)
class StagedWrite:
    """A write that is persisted in the staging folder but not yet committed to its table."""

    table: Table
    work: str
    schema: StructType
    written: set[str]
    replaced: set[str]
    since: str

    def read(self) -> DataFrame:
        """Read the staged rows, to validate them or derive other data before the commit."""
        return self.table._load(self.schema, f"{self.work}/new")

    def publish(self) -> None:
        """Commit the write, swapping in the staged files for those they replace."""
        self.table._publish(self)


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` (by default in the shared workspace) and read it back."""
    table = Table(df.sparkSession, path or new_workspace_path(df.sparkSession))
    table.overwrite(df)
    return table.read()


def _latest_commit_marker(names: Iterable[str]) -> str:
    return max(
        (name for name in names if name.startswith(_COMMIT_MARKER_PREFIX)),
        default=_COMMIT_MARKER_PREFIX,
    )


def _group_by_parent(paths: Iterable[str]) -> dict[str, set[str]]:
    names_by_parent = defaultdict(set)
    for parent, _, name in (path.rpartition("/") for path in paths):
        names_by_parent[parent].add(name)
    return names_by_parent


def _new_staging_path() -> str:
    return (
        f"{_STAGING_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


def _merge_schemas(current: StructType | None, incoming: StructType) -> StructType:
    """Return the current columns followed by any new ones. Reject column type changes."""
    fields = {field.name: field for field in current or ()}
    for field in incoming.toNullable():
        existing = fields.setdefault(field.name, field)
        if existing.dataType != field.dataType:
            raise WriteRejected(
                f"Cannot store {field.simpleString()} as {existing.simpleString()}."
            )
    return StructType(list(fields.values()))
