"""Readers for raw files: text lines, binary files and binary-file manifests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINARY_SCHEMA = "path string, content binary"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the files, folders or globs: ``path, line``.

    Line ends (LF, CRLF) are removed and blank lines are kept.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_binary_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file under ``paths``: ``path, modified, length, content``.

    Spark's file listing skips names starting with ``_`` or ``.`` and returns
    paths as URIs; to read an exact list of files (every name, as written),
    use :func:`read_binary_manifest`.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select("path", F.col("modificationTime").alias("modified"), "length", "content")
    )


def _open_listed(root: str | None):
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        base = _local_or_uri(root) if root else None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                if base:
                    # Names are joined to the opened root as they are: a space or % in one is no escape.
                    filesystem, inner = base[0], f"{base[1].rstrip('/')}/{path.lstrip('/')}"
                else:
                    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
                with filesystem.open_input_stream(inner, compression=None) as stream:
                    content = stream.read()
                # One output batch per file keeps a task's memory to one file.
                yield pa.RecordBatch.from_arrays([pa.array([path], pa.string()), pa.array([content], pa.binary())], ["path", "content"])

    return contents


def read_binary_manifest(
    manifest: DataFrame, column: str = "path", files_per_task: int = 16, root: str | None = None
) -> DataFrame:
    """Open every path listed in ``manifest`` on the executors: ``path, content``.

    The key is the path as written in the manifest; with a ``root`` folder the
    file lies below it. A listed file that cannot be opened fails the job.
    There is one task for about ``files_per_task`` paths, however long the list is.
    """
    listed = manifest.select(F.col(column).alias("path")).where(F.col("path").isNotNull() & (F.col("path") != ""))
    files = listed.count()
    tasks = max(1, -(-files // files_per_task))
    return listed.repartition(tasks, "path").mapInArrow(_open_listed(root), BINARY_SCHEMA)


LINE_TABLE_SCHEMA = "path string, byte_offset bigint, line string"


def _local_or_uri(uri: str):
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _first_line_start(uri: str, split_start: int) -> int:
    """Byte offset of the first line a split beginning at ``split_start`` yields.

    A split that does not start the file skips to just past the first LF at or
    after its start (the line crossing the boundary belongs to the split
    before), so one short read from ``split_start`` finds it.
    """
    if split_start == 0:
        return 0
    filesystem, inner = _local_or_uri(uri)
    with filesystem.open_input_file(inner) as handle:
        handle.seek(split_start)
        position = split_start
        while True:
            chunk = handle.read(64 * 1024)
            if not chunk:
                return position
            found = chunk.find(b"\n")
            if found >= 0:
                return position + found + 1
            position += len(chunk)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import numpy as np
    import pyarrow.compute as pc

    split, next_offset = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths, starts, lines = batch.column(0), batch.column(1), batch.column(2)
        sizes = pc.add(pc.binary_length(lines.cast(pa.binary())), 1).to_numpy(zero_copy_only=False).astype("int64")
        # Rows of one split arrive together and in file order: find where a
        # new split begins, then offsets are a running sum within each run.
        begins = np.zeros(n, dtype=bool)
        begins[0] = True
        if n > 1:
            changed_path = pc.not_equal(paths.slice(1), paths.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            changed_start = np.diff(starts.to_numpy(zero_copy_only=False)) != 0
            begins[1:] = changed_path | changed_start
        run_first = np.flatnonzero(begins)
        before = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        offsets = np.empty(n, dtype="int64")
        for k, first in enumerate(run_first):
            last = run_first[k + 1] if k + 1 < len(run_first) else n
            key = (paths[first].as_py(), int(starts[first].as_py()))
            if key != split:
                split, next_offset = key, _first_line_start(key[0], key[1])
            offsets[first:last] = next_offset + before[first:last] - before[first]
            next_offset = int(offsets[last - 1] + sizes[last - 1])
        yield pa.RecordBatch.from_arrays([paths, pa.array(offsets, pa.int64()), lines], ["path", "byte_offset", "line"])


def read_line_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Text files as a line table: ``path, byte_offset, line``, split at LF only.

    Folders are read with all files below them when ``recursive`` (folder
    names such as ``delivery=...`` then stay part of ``path`` only).

    A trailing CR stays in its line, blank lines are kept, and
    ``byte_offset`` is the UTF-8 byte position of the line in its file. Files
    are read in parallel splits in one pass with no shuffle: each task adds
    line lengths to the start of its split's first line, which it finds with
    one short read at the split boundary. Paths must be readable by
    ``pyarrow.fs`` on the executors (local files, or URIs it supports).
    Compressed files are not split, and their offsets count decompressed
    bytes.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
    return raw.mapInArrow(_with_offsets, LINE_TABLE_SCHEMA)


def stream_line_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files arriving in ``folder`` as a streaming line table (see :func:`read_line_files`)."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
    return raw.mapInArrow(_with_offsets, LINE_TABLE_SCHEMA)
