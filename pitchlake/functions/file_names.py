"""The naming rule of landing files: ``raw/<feed>/matches_data_<yyyyMMdd_HHmmss>.json``.

The stamp is the local time of the extraction. It tells which day's run a file belongs to, and
which of two files is the newer.
"""

import re
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, substring_index, when

from pitchlake.functions.clock import to_local

FILE_NAME_GLOB = "matches_data_*.json"

_FILE_NAME_PATTERN = r"\Amatches_data_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json\z"
_TIMESTAMP_PATTERN = r"(\d+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*"


def build_landing_path(feed: Column, run_ts: Column) -> Column:
    """Build the file path for a feed's run, relative to the landing directory."""
    timestamp_str = regexp_replace(
        to_local(run_ts).cast("string"), _TIMESTAMP_PATTERN, "$1$2$3_$4$5$6"
    )
    return concat(lit("raw/"), feed, lit("/matches_data_"), timestamp_str, lit(".json"))


def parse_file_timestamp(path: Column) -> Column:
    """Parse the local timestamp from a file name; null if the name or timestamp is invalid."""
    file_name = substring_index(path, "/", -1)
    timestamp_str = regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3 $4:$5:$6")
    return when(
        file_name.startswith("matches_data_"), timestamp_str.try_cast("timestamp_ntz")
    )


def extract_feed_folder(path: Column) -> Column:
    """Return the parent directory of a file path."""
    return regexp_replace(path, r"/[^/]*\z", "")


def parse_file_date(file_name: str) -> date | None:
    """Parse a file name's date like ``parse_file_timestamp``, to prune files before reading."""
    if match := re.fullmatch(r"matches_data_(\d{8})_(\d{6})\.json", file_name):
        with suppress(ValueError):
            return datetime.fromisoformat("T".join(match.groups())).date()
    return None
