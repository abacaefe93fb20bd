"""The landing folder: multi-line JSON files, each an array of competition envelopes."""

import re
from datetime import date
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sequence,
    struct,
    to_json,
    transform,
    when,
)

from pitchlake import schemas, tasks
from pitchlake.functions.clock import to_utc
from pitchlake.functions.file_names import (
    FILE_NAME_GLOB,
    parse_file_date,
    parse_file_timestamp,
)
from pitchlake.functions.strict_json import parse_whole
from pitchlake.session import overriding
from pitchlake.sources.filesystem import (
    Folder,
    file_stream_reader,
    tune_for_small_files,
)
from pitchlake.sources.tables import empty_dataframe

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = "path string, millis bigint"
_FOLDERS_PER_CORE = 4
_BYTES_PER_CHUNK = 256 << 10
_SCHEME = r"\A\w+:/*"

# Spark skips names that start with a dot or an underscore, and Hadoop rejects colons and drops
# empty names. Paths derived from the data are therefore escaped with these rules, each given as
# (literal, escape sequence, regex to match). They also prevent path traversal via "..".
_ESCAPES = (
    ("%", "%25", "%(?=25|3A|2E|5F|00)"),
    (":", "%3A", ":"),
    (".", "%2E", r"(?<![^/])\."),
    ("_", "%5F", r"(?<![^/])_"),
    ("", "%00", r"(?<![^/])(?=/|\z)"),
)


class LandingFolder:
    """Reads and writes files as ``(file_path, landed_at, body)`` rows, on the executors.

    ``file_path`` is relative to the folder, so lineage stays valid when the folder moves.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, day: date | None = None) -> DataFrame:
        """Read the files for one local day, or all non-empty files matching the file name glob.

        Returns an empty DataFrame if the folder does not exist.
        """
        return (
            self.read_between(day, day)
            if day
            else self._as_files(self._scan(FILE_NAME_GLOB))
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the files whose file name timestamp falls in an inclusive range of local dates.

        Spark neither indexes nor opens files outside the range.
        """
        if (start_date, end_date) == (date.min, date.max):
            files_df = self._with_empty_files(self._scan(FILE_NAME_GLOB))
            return files_df.where(parse_file_timestamp(col("file_path")).isNotNull())

        def is_in_range(name: str) -> bool:
            file_date = parse_file_date(name)
            return file_date is not None and start_date <= file_date <= end_date

        paths = self.folder.find(
            is_in_range, lambda n: n[0] in "._" or fnmatchcase(n, FILE_NAME_GLOB)
        )
        if not paths:
            return self._as_files(empty_dataframe(self.spark, _BINARY_FILE_SCHEMA))
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        with tune_for_small_files(self.spark):
            return self._with_empty_files(
                self.spark.read.load(escaped_paths, "binaryFile")
            )

    def read_everything(self) -> DataFrame:
        """Read all files, including those that do not match the file name glob."""
        return self._with_empty_files(self._scan("*"))

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of newly landed files.

        File discovery runs on the executors unless ``files_per_batch`` limits the batch size.
        That limit requires Spark's file source, which tracks every file name on the driver and
        uses a different checkpoint format.
        """
        self.folder.create()
        if not files_per_batch:
            return self._as_files(self._poll())
        reader = file_stream_reader(self.spark).options(
            recursiveFileLookup=True,
            pathGlobFilter=FILE_NAME_GLOB,
            maxFilesPerTrigger=files_per_batch,
        )
        with tune_for_small_files(self.spark):
            return self._as_files(
                reader.load(self.folder.path, "binaryFile", _BINARY_FILE_SCHEMA)
            )

    def write_bodies(self, files_df: DataFrame) -> int:
        """Write each ``body`` to its ``file_path`` and return the number of files.

        A row cannot span Arrow batches, so bodies are sent to Python in chunks. There is no
        shuffle after chunking, which keeps a file's chunks together and in order.
        """
        chunks_df = files_df.select(
            "file_path", explode(_split_into_chunks(col("body"))).alias("piece")
        )
        return self._write(chunks_df, tasks.render_body)

    def write_envelopes(self, parts_df: DataFrame, order: str) -> int:
        """Write ``parts_df`` as one envelope per file and competition; return the file count.

        Besides ``file_path`` and the envelope's own fields, each row has ``matches_json``: a
        non-empty JSON array with some or all of the envelope's matches. The arrays are
        concatenated in ascending ``order`` as they stream to the file. Empty input writes nothing.
        """
        header = to_json(struct("competition_code", "extraction_date", "season"))
        sorted_df = (
            parts_df.repartition("file_path")
            .sortWithinPartitions("file_path", "competition_code", order)
            .select("file_path", header.alias("header"), "matches_json")
        )
        return self._write(sorted_df, tasks.render_envelopes)

    def relative(self, uri: Column) -> Column:
        """Convert a URI with any scheme to a ``file_path``; URIs outside the folder stay absolute."""
        base_path = re.sub(_SCHEME, "", self.folder.path)
        return _unescape_path(regexp_replace(uri, rf"{_SCHEME}\Q{base_path}/\E", ""))

    def _poll(self) -> DataFrame:
        """On each trigger, list the folder and read the files not yet in the state store.

        A single task walks the tree until it has enough subfolders for all cores, which then
        list them in parallel.
        """
        root_uri = self.folder.arrow_uri()
        parallelism = self.spark.sparkContext.defaultParallelism
        list_files = partial(tasks.list_files, root_uri=root_uri, glob=FILE_NAME_GLOB)
        read_files = partial(tasks.read_files, root_uri=root_uri)
        return (
            self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            .selectExpr("'/' AS path", "0L AS millis")
            .mapInArrow(
                partial(list_files, most_folders=_FOLDERS_PER_CORE * parallelism),
                _LISTING_SCHEMA,
            )
            .repartition(parallelism, "path")
            .mapInArrow(list_files, _LISTING_SCHEMA)
            .dropDuplicates(["path"])
            .mapInArrow(read_files, f"{_LISTING_SCHEMA}, content binary")
            .selectExpr(
                "substr(path, 2) AS path",
                "timestamp_millis(millis) AS modificationTime",
                "content",
            )
        )

    def _scan(self, glob: str) -> DataFrame:
        if not self.folder.exists():
            return empty_dataframe(self.spark, _BINARY_FILE_SCHEMA)
        with tune_for_small_files(self.spark):
            return self.spark.read.load(
                self.folder.path,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter=glob,
            )

    def _with_empty_files(self, scan_df: DataFrame) -> DataFrame:
        """Add rows for zero-byte files, which Spark indexes but omits from the scan.

        Only paths are collected to the driver, and no more than Spark's file index already holds.
        """
        scanned_paths = set(
            scan_df.select(regexp_replace("path", _SCHEME, "")).toArrow()[0].to_pylist()
        )
        indexed_paths = map(unquote, scan_df.inputFiles())
        empty_paths = [
            path
            for path in indexed_paths
            if re.sub(_SCHEME, "", path) not in scanned_paths
        ]
        if not empty_paths:
            return self._as_files(scan_df)
        mtimes = [self.folder.modified_at(path) for path in empty_paths]
        empty_files_df = self.spark.createDataFrame(
            pa.table({"path": empty_paths, "millis": mtimes})
        ).coalesce(1)
        return self._as_files(
            scan_df.union(
                empty_files_df.selectExpr(
                    "path", "timestamp_millis(millis)", "0L", "binary('')"
                )
            )
        )

    def _as_files(self, scan_df: DataFrame) -> DataFrame:
        return scan_df.select(
            self.relative(col("path")).alias("file_path"),
            to_utc(col("modificationTime")).alias("landed_at"),
            make_valid_utf8(col("content").cast("string")).alias("body"),
        )

    def _write(self, df: DataFrame, render: tasks.Renderer) -> int:
        write_files = partial(
            tasks.write_files, root_uri=self.folder.arrow_uri(), render=render
        )
        counts_df = df.withColumn(
            "file_path", _escape_path(col("file_path"))
        ).mapInArrow(write_files, "files bigint")
        # Rows can be large, and Python holds several copies of a batch while decoding it.
        batch_size_conf = {
            "spark.sql.execution.arrow.maxBytesPerBatch": tasks.BYTES_PER_BATCH
        }
        with overriding(df.sparkSession, batch_size_conf):
            return counts_df.agg(F.sum("files")).first()[0] or 0


def parse_files(
    files_df: DataFrame, envelope_schema: str = schemas.ENVELOPE
) -> DataFrame:
    """Add columns parsed from each file's name and body.

    ``file_ts`` is the timestamp in the file name. ``envelopes`` is the body parsed with
    ``envelope_schema`` (the raw schema or a wider one), or null unless the body is a single
    complete array of envelopes. ``is_malformed`` flags non-blank bodies that fail this check.
    """
    parsed_df = files_df.withColumn(
        "envelopes", parse_whole("body", f"array<{envelope_schema}>", "file_path")
    )
    is_valid = coalesce(forall("envelopes", isnotnull), lit(False))
    return parsed_df.withColumns(
        {
            "file_ts": parse_file_timestamp(col("file_path")),
            "envelopes": when(is_valid, col("envelopes")),
            "is_malformed": ~is_valid & col("body").rlike(r"(?U)\S"),
        }
    )


def _split_into_chunks(text: Column) -> Column:
    """Split ``text`` into binary chunks of at most ``_BYTES_PER_CHUNK`` bytes.

    An empty string yields one empty chunk.
    """

    def split_bytes(content: Column) -> Column:
        first_offset = lit(1)
        chunk_size = lit(_BYTES_PER_CHUNK)
        offsets = sequence(
            first_offset, greatest(length(content), first_offset), chunk_size
        )
        return transform(offsets, lambda offset: content.substr(offset, chunk_size))

    # Wrap the text in an array so the binary cast is evaluated once, not once per chunk.
    return transform(array(text.cast("binary")), split_bytes)[0]


def _escape_path(path: Column) -> Column:
    for _, escape, pattern in _ESCAPES:
        path = regexp_replace(path, pattern, escape)
    return path


def _unescape_path(path: Column) -> Column:
    for character, escape, _ in reversed(_ESCAPES):
        path = replace(path, lit(escape), lit(character))
    return path
