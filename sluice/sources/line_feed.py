"""A retrying custom streaming source of log lines, built on the Python Data Source API.

Feeders drop JSON Lines files into a folder (local, or any URI pyarrow can
open, such as ``hdfs://`` or ``s3://``), under any names.  The paths taken by
each batch are kept as a list in a shared folder (option ``consumed``, best
inside the checkpoint folder), and the source's offset is the number of lists.
A file is new unless a list has its path, so its age and the order in which
files appear decide nothing.
Each micro-batch turns the new files into partitions read on executors, so a
stream restarted from its checkpoint resumes exactly where it stopped.  Files
are read in blocks.  A read that fails (the file is briefly unavailable, a
network share hiccups) is retried with back-off from where it stopped, before
the task gives up, so a retry can neither lose nor duplicate lines.  Consecutive small files are packed into partitions of about
128 MB (option ``bytesPerPartition``), so many small landing files do not
become many tiny tasks.

Register once per session with :func:`register`, then read with
``spark.readStream.format("linefeed").option("path", folder).option("consumed", lists).load()``.
"""

from __future__ import annotations

import io
import json
import os
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluice.session import ship_package

LINE_FEED_SCHEMA = (
    "line_id bigint, feed string, host string, landing_file string, "
    "ts timestamp, ingested_at timestamp, line string"
)

#: Files are read in blocks of about this size, so memory does not depend on theirs.
#: A task holds a block several times over while it parses it, and every core runs a task.
BLOCK_BYTES = 1 << 20


class FilePartition(InputPartition):
    """Consecutive feed files read by one task."""

    def __init__(self, paths: list[str]):
        self.paths = paths


def pack_files(files: list[tuple[str, int]], target_bytes: int) -> list[list[str]]:
    """Group consecutive ``(path, size)`` files into lists of about ``target_bytes`` each (at least one file)."""
    groups, current, size = [], [], 0
    for path, n in files:
        if current and size + n > target_bytes:
            groups.append(current)
            current, size = [], 0
        current.append(path)
        size += n
    if current:
        groups.append(current)
    return groups


def _filesystem(root: str):
    """``(filesystem, path)`` for a local path or a URI such as ``hdfs://`` or ``s3://``."""
    from pyarrow import fs as pafs

    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), os.path.abspath(root)


def list_feed_files(root: str) -> list[tuple[int, str, int]]:
    """``(modification time in ns, path, size in bytes)`` of the data files under ``root``, oldest first.

    Hidden and marker files and folders are skipped.
    """
    from pyarrow import fs as pafs

    root = root.rstrip("/")
    filesystem, base = _filesystem(root)
    try:
        infos = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    except FileNotFoundError:
        return []
    prefix = root[: len(root) - len(base)] if "://" in root and root.endswith(base) else ""
    found = []
    for info in infos:
        if info.type != pafs.FileType.File or not info.path.endswith(".json"):
            continue
        rel = info.path[len(base):].lstrip("/")
        if any(part.startswith((".", "_")) for part in rel.split("/")):
            continue
        found.append((info.mtime_ns or 0, prefix + info.path, info.size or 0))
    return sorted(found)


def _open(path: str):
    filesystem, inner = _filesystem(path)
    return filesystem.open_input_file(inner)


def _json_blocks(path: str, attempts: int, backoff_s: float, opener) -> Iterator[bytes]:
    """Whole lines of a file, about :data:`BLOCK_BYTES` at a time.

    After a failed read the file is opened again and skipped up to where the
    reading stopped; ``attempts`` counts the failures in a row.
    """
    position, rest, failed = 0, b"", 0
    while True:
        try:
            with opener(path) as file:
                file.seek(position)
                while chunk := file.read(BLOCK_BYTES):
                    position, failed = position + len(chunk), 0
                    lines, newline, rest = (rest + chunk).rpartition(b"\n")
                    if newline:
                        yield lines
            break
        except OSError:
            failed += 1
            if failed == attempts:
                raise
            time.sleep(backoff_s * 2 ** (failed - 1))
    yield rest


def read_with_retry(path: str, attempts: int, backoff_s: float, opener=None):
    """Read one feed file as Arrow record batches, a block at a time, retrying failed reads with exponential back-off."""
    import pyarrow as pa
    import pyarrow.json as pj

    schema = pa.schema(
        [
            ("line_id", pa.int64()),
            ("feed", pa.string()),
            ("host", pa.string()),
            ("landing_file", pa.string()),
            ("ts", pa.timestamp("us", tz="UTC")),
            ("ingested_at", pa.timestamp("us", tz="UTC")),
            ("line", pa.string()),
        ]
    )
    for block in _json_blocks(path, attempts, backoff_s, opener or _open):
        if block.strip():
            # One block of the parser holds all, so no line is cut.
            whole = pj.ReadOptions(use_threads=False, block_size=len(block) + 1)
            yield from pj.read_json(io.BytesIO(block), whole, pj.ParseOptions(explicit_schema=schema)).to_batches()


class LineFeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.attempts = int(options.get("retries", "5"))
        self.backoff_s = float(options.get("backoffSeconds", "0.2"))
        self.target_bytes = int(options.get("bytesPerPartition", str(128 * 1024 * 1024)))
        self.consumed = options["consumed"].rstrip("/")
        # Paths in the first ``lists`` lists.
        self.known: set[str] = set()
        self.lists = 0

    def __getstate__(self) -> dict:
        """Tasks that read files need no paths but their own."""
        return self.__dict__ | {"known": set(), "lists": 0}

    def _list(self, number: int) -> list[tuple[str, int]] | None:
        """``(path, size)`` of the files in a list, None if it was not written."""
        filesystem, folder = _filesystem(self.consumed)
        try:
            with filesystem.open_input_file(f"{folder}/{number}.json") as file:
                return [(path, size) for path, size in json.loads(file.read())]
        except FileNotFoundError:
            return None

    def _write_list(self, number: int, files: list[tuple[str, int]]) -> None:
        """Written under another name first, so that a list is whole or missing."""
        filesystem, folder = _filesystem(self.consumed)
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(f"{folder}/{number}.part") as file:
            file.write(json.dumps(files).encode())
        filesystem.move(f"{folder}/{number}.part", f"{folder}/{number}.json")

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        # After a restart, lists may be there that no batch has read yet; they stay as they are.
        while (files := self._list(self.lists)) is not None:
            self.known.update(path for path, _ in files)
            self.lists += 1
        new = [(path, size) for _, path, size in list_feed_files(self.path) if path not in self.known]
        if new:
            self._write_list(self.lists, new)
            self.known.update(path for path, _ in new)
            self.lists += 1
        return {"lists": self.lists}

    def partitions(self, start: dict, end: dict):
        new = []
        for number in range(start["lists"], end["lists"]):
            files = self._list(number)
            if files is None:
                raise FileNotFoundError(f"list {number} of consumed files is missing in {self.consumed}")
            new += files
        return [FilePartition(group) for group in pack_files(new, self.target_bytes)]

    def commit(self, end: dict) -> None:
        """Nothing to release: consumed files stay for other readers."""

    def read(self, partition: FilePartition):
        for path in partition.paths:
            yield from read_with_retry(path, self.attempts, self.backoff_s)


class LineFeedDataSource(DataSource):
    """``format("linefeed")``: log lines from a folder of JSON Lines feed files."""

    @classmethod
    def name(cls) -> str:
        return "linefeed"

    def schema(self) -> str:
        return LINE_FEED_SCHEMA

    def streamReader(self, schema):
        return LineFeedStreamReader(self.options)


def register(spark) -> None:
    """Register ``format("linefeed")`` in this session.

    The source's classes are pickled by value, so the Python processes that
    plan and read the source need not import this package; executors also
    get the package itself for anything else that runs there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ship_package(spark)
    spark.dataSource.register(LineFeedDataSource)
