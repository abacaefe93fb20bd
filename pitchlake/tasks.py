"""Python helpers that run on executors and process Arrow batches.

This module imports nothing from the package and is pickled by value with each task, so executors
need numpy, pandas and pyarrow but no installed copy of the library.
"""

import json
import math
import posixpath
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Renderer = Callable[[Iterable[tuple]], Iterator[str | bytes]]

_ROWS_PER_BATCH = 10_000

# A batch of file contents is flushed once it reaches or exceeds this size.
BYTES_PER_BATCH = 4 << 20

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")

# Spark escapes non-BMP characters as surrogate pairs when it copies JSON. Escaped backslashes are
# matched too, so that the text after them is not mistaken for an escape sequence.
_ESCAPED_SURROGATE_PAIR = re.compile(r"\\(?:\\|(uD[89AB]\w\w\\uD[C-F]\w\w))")


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
        )


def compose_accents(names: pd.Series) -> pd.Series:
    """Normalize to Unicode NFC, for which Spark has no built-in function."""
    return names.str.normalize("NFC")


def list_files(
    batches: Batches, *, root_uri: str, glob: str, most_folders: float = math.inf
) -> Batches:
    """Expand the directories in ``(path, millis)`` rows into non-empty files matching ``glob``.

    Paths are relative to the root and start with a slash; directory paths also end with one.
    Listing is recursive until more than ``most_folders`` directories are queued, at which point
    they are yielded unexpanded for other tasks to list.
    """
    filesystem, root = FileSystem.from_uri(root_uri)
    pending_dirs = deque()
    for batch in batches:
        is_dir = pc.ends_with(batch["path"], "/")
        pending_dirs += batch["path"].filter(is_dir).to_pylist()
        yield pa.record_batch(
            batch.filter(pc.invert(is_dir)).columns, batch.column_names
        )
    while 0 < len(pending_dirs) <= most_folders:
        directory, files = pending_dirs.popleft(), []
        for entry in filesystem.get_file_info(
            FileSelector(root + directory, allow_not_found=True)
        ):
            if _HIDDEN_FILE_PATTERN.fullmatch(name := entry.base_name):
                continue
            if entry.type == FileType.Directory:
                pending_dirs.append(f"{directory}{name}/")
            elif entry.size and fnmatchcase(name, glob):
                files.append(
                    {"path": directory + name, "millis": entry.mtime_ns // 10**6}
                )
        yield from pa.Table.from_pylist(files).to_batches(_ROWS_PER_BATCH)
    unlisted_dirs = [{"path": directory, "millis": 0} for directory in pending_dirs]
    yield from pa.Table.from_pylist(unlisted_dirs).to_batches(_ROWS_PER_BATCH)


def read_files(batches: Batches, *, root_uri: str) -> Batches:
    """Read each file returned by ``list_files`` into an added ``content`` column."""
    filesystem, root = FileSystem.from_uri(root_uri)
    files, batch_bytes = [], 0
    for path, millis in _rows(batches):
        with filesystem.open_input_stream(root + path, None) as stream:
            files.append({"path": path, "millis": millis, "content": stream.read()})
        batch_bytes += len(files[-1]["content"])
        if batch_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files)
            files, batch_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def write_files(batches: Batches, *, root_uri: str, render: Renderer) -> Batches:
    """Group consecutive rows by the path in their first column and stream them to that file.

    Each file is written to a temporary path and renamed when complete, so readers and retried
    tasks never see a partial file. Yields the number of files written.
    """
    filesystem, root = FileSystem.from_uri(root_uri)
    num_written = 0
    for path, rows in groupby(_rows(batches), itemgetter(0)):
        target_path = f"{root}/{path}"
        directory = posixpath.dirname(target_path)
        temp_path = f"{directory}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=1 << 16
        ) as stream:
            for chunk in render(rows):
                is_text = isinstance(chunk, str)
                stream.write(
                    chunk.encode("utf-8", "backslashreplace") if is_text else chunk
                )
        filesystem.move(temp_path, target_path)
        num_written += 1
    yield pa.record_batch({"files": [num_written]})


def render_body(rows: Iterable[tuple]) -> Iterator[bytes]:
    """Yield the bytes of ``(path, body chunk)`` rows unchanged."""
    return (chunk for _, chunk in rows)


def render_envelopes(rows: Iterable[tuple]) -> Iterator[str]:
    """Render sorted ``(path, header object, array of matches)`` rows as a JSON array of envelopes.

    Consecutive rows with the same header form one envelope, which is never fully held in memory.
    """
    for envelope_index, (header, chunks) in enumerate(groupby(rows, itemgetter(1))):
        yield ",\n" if envelope_index else "[\n"
        yield f'    {header[:-1]},"matches":['
        for chunk_index, (_, _, matches) in enumerate(chunks):
            yield f"{',' if chunk_index else ''}\n        {_ESCAPED_SURROGATE_PAIR.sub(_unescape, matches[1:-1])}"
        yield "\n    ]}"
    yield "\n]\n"


def _unescape(found: re.Match) -> str:
    return json.loads(f'"{found[0]}"') if found[1] else found[0]


def merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return ``roots`` (each node's lowest connected node) after adding the edges in ``pairs``."""
    roots, pairs = roots.copy(), roots[pairs]
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
    return roots


def lowest_linked(batches: Batches, *, seed: int) -> Batches:
    """Map each node of ``(node, other)`` edges to its connected component's lowest-hash node."""
    edge_frames = [batch.to_pandas() for batch in batches]
    if not edge_frames:
        return
    endpoints, nodes = pd.factorize(pd.concat(edge_frames).to_numpy().ravel())
    hashes = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
        "int64"
    )
    hash_order = np.argsort(hashes)
    pairs = np.argsort(hash_order)[endpoints].reshape(-1, 2)
    roots = hash_order[merge_components(np.arange(len(nodes)), pairs)]
    components = pa.table(
        {"node": nodes[hash_order], "leader": nodes[roots], "hash": hashes[roots]}
    )
    yield from components.to_batches(_ROWS_PER_BATCH)


def play_elo(batches: Batches, *, k_factor: float, scale: float) -> Batches:
    """Apply match results in row order and yield each team's final Elo rating.

    Rows are ``(competition, pool, home, away, home outcome, home initial rating, away initial
    rating)``, sorted so that each pool's results are consecutive. Within a competition, pools
    have no teams in common.
    """
    for results in _rebatch_by_group(batches):
        competition, _, home, away, outcomes, *initial_ratings = (
            column.to_numpy() for column in results.columns
        )
        codes = np.tile(competition, 2)
        names = np.append(home, away)
        team_keys = pd.factorize(codes)[0] * len(names) + pd.factorize(names)[0]
        _, first_indices, team_ids, played = np.unique_all(team_keys)
        ratings = np.concatenate(initial_ratings)[first_indices].tolist()
        peak_ratings = ratings.copy()
        for home_id, away_id, outcome in zip(
            *team_ids.reshape(2, -1).tolist(), outcomes.tolist()
        ):
            delta = k_factor * (
                outcome
                - 1 / (1 + 10 ** ((ratings[away_id] - ratings[home_id]) / scale))
            )
            ratings[home_id] += delta
            ratings[away_id] -= delta
            gainer_id = home_id if delta > 0 else away_id
            peak_ratings[gainer_id] = max(peak_ratings[gainer_id], ratings[gainer_id])
        columns = ["competition_code", "team", "played", "rating", "peak_rating"]
        final_ratings = pa.table(
            [codes[first_indices], names[first_indices], played, ratings, peak_ratings],
            columns,
        )
        yield from final_ratings.to_batches(_ROWS_PER_BATCH)


def _rebatch_by_group(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows, splitting only where the value of the first or second column changes."""
    buffered = []
    for batch in batches:
        competition, pool = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:2]
        )
        boundaries = (
            np.flatnonzero(
                (competition[1:] != competition[:-1]) | (pool[1:] != pool[:-1])
            )
            + 1
        )
        if len(boundaries):
            yield pa.Table.from_batches([*buffered, batch[: boundaries[-1]]])
            buffered, batch = [], batch[boundaries[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
