"""Text sinks: replace a folder of text files, or deliver exactly one file.

Both sinks replace their output on every run (static overwrite: the whole
folder is cleared by the writer first), so a rerun over an earlier or stopped
run's output succeeds and leaves nothing behind from it.

:func:`write_single_file` writes its one file with a single task, so it is meant
for small results. For large ones, write parts first and let
:func:`consolidate_text` copy them into one file: in a local or mounted folder
many tasks fill that file together, each its own range of bytes.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logflow.sources.logs import LINE_SEP


#: Bytes of a single file that one task writes. Ranges begin at whole memory pages, so tasks on
#: different machines never write to the same page of a mounted file.
BYTES_PER_TASK = 64 * 2**20


def write_text_overwrite(
    df: DataFrame,
    path: str,
    line_sep: str = LINE_SEP,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> str:
    """Write the one text column of ``df`` as text part files, replacing ``path``.

    With ``partition_by`` the other columns select sub-folders
    (``<col>=<value>``), and only the text column is written into the files.
    """
    w = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("lineSep", line_sep)
    )
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
    return path


def write_single_file(
    df: DataFrame,
    path: str,
    order_by: str | None = None,
    line_sep: str = LINE_SEP,
    compression: str | None = None,
) -> str:
    """Write the text column of ``df`` into exactly one file under ``path``.

    ``coalesce(1)`` funnels the input partitions into the writing task
    without a shuffle. ``order_by`` names a column whose order the lines must
    follow (for example clicks before visits); it is sorted inside that one
    task and not written.
    """
    one = df.coalesce(1)
    if order_by is not None and order_by in df.columns:
        one = one.sortWithinPartitions(order_by).drop(order_by)
    return write_text_overwrite(one, path, line_sep, compression=compression)


def read_text_output(spark: SparkSession, path: str, line_sep: str = LINE_SEP) -> DataFrame:
    """The lines a text sink wrote, one ``value`` row each (partition columns dropped)."""
    return spark.read.option("lineSep", line_sep).text(path).select("value")


def consolidate_text(
    spark: SparkSession,
    parts_path: str,
    path: str,
    order_by: str | None = None,
    line_sep: str = LINE_SEP,
) -> str:
    """Copy the lines of a text output (``parts_path``) into one file at ``path``.

    The parts stay in place, and each is copied as it is, so a record with line
    breaks inside stays whole. Parts follow each other in the order of the
    partition column ``order_by`` if one is given, else in any order.

    In a local or mounted folder the parts are copied by many tasks. File systems
    that can't write into the middle of a file, and compressed parts, need one
    task that reads and writes every line once. Nothing is sorted.
    """
    # Files are read whole and all by one task. The settings for that live in a session of their own.
    copier = spark.newSession()
    copier.conf.set("spark.sql.files.minPartitionNum", "1")
    copier.conf.set("spark.sql.files.maxPartitionBytes", str(2**62))
    reader = copier.read.option("lineSep", line_sep)
    parts = reader.text(parts_path)
    uris = parts.inputFiles()
    folders = []
    if order_by is not None and order_by in parts.columns:
        found = {m[1] for m in (re.search(f"/{re.escape(order_by)}=([^/]*)/", f) for f in uris) if m}
        folders = sorted(found, key=lambda value: (len(value), value) if value.isdigit() else (0, value))
    if all(uri.startswith("file:") and uri.endswith(".txt") for uri in uris):
        empty = copier.createDataFrame([], "value string").coalesce(1)
        # The mark of success comes when the file is whole.
        empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
        made = reader.text(path).inputFiles()
        if made and made[0].startswith("file:"):
            place = {f"/{order_by}={value}/": i for i, value in enumerate(folders)}
            ordered = sorted(uris, key=lambda uri: (next((i for part, i in place.items() if part in uri), -1), uri))
            _fill_together(spark, [_local(uri) for uri in ordered], _local(made[0]), line_sep.encode())
            return path
    lines = parts.select("value")
    if folders:
        lines = reduce(DataFrame.union, (reader.text(f"{parts_path.rstrip('/')}/{order_by}={v}") for v in folders))
    return write_text_overwrite(lines.coalesce(1), path, line_sep)


def _local(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _sizes(line_sep: bytes):
    """Each file's size, and whether its last line lacks its end."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open(path, "rb") as part:
                    size = part.seek(0, os.SEEK_END)
                    part.seek(max(0, size - len(line_sep)))
                    open_end = size > 0 and part.read() != line_sep
                yield pa.RecordBatch.from_pylist([{"path": path, "size": size, "open_end": open_end}])

    return sizes


def _write_range(target: str, line_sep: bytes):
    """Copies pieces of parts to their place. A piece has a path, a range of bytes and the part's size; a line end follows a part that lacks it."""

    def write(task: tuple[int, list[tuple[str, int, int, int]]]) -> None:
        at, pieces = task
        with open(os.open(target, os.O_WRONLY), "wb") as out:
            out.seek(at)
            for path, begin, end, size in pieces:
                with open(path, "rb") as part:
                    part.seek(begin)
                    left = min(end, size) - begin
                    while left > 0:
                        data = part.read(min(left, 2**20))
                        if not data:
                            raise OSError(f"{path} became shorter while it was copied")
                        out.write(data)
                        left -= len(data)
                if end > size:
                    out.write(line_sep[max(0, begin - size) : end - size])

    return write


def _fill_together(spark: SparkSession, parts: list[str], made: str, line_sep: bytes) -> None:
    """Puts the parts, in their order, into one new file in the place of the empty file ``made``."""
    tasks = max(1, min(len(parts), 200))
    files = spark.createDataFrame([(path,) for path in parts], "path string").repartition(tasks)
    sizes = {r["path"]: r for r in files.mapInArrow(_sizes(line_sep), "path string, size long, open_end boolean").collect()}
    ranges: dict[int, list[tuple[str, int, int, int]]] = {}
    at = 0
    for path in parts:
        size = sizes[path]["size"]
        whole, begin = size + len(line_sep) * sizes[path]["open_end"], 0
        while begin < whole:
            end = min(whole, begin + BYTES_PER_TASK - at % BYTES_PER_TASK)
            ranges.setdefault(at // BYTES_PER_TASK, []).append((path, begin, end, size))
            at += end - begin
            begin = end

    folder, name = os.path.split(made)
    target = f"part-00000-{uuid.uuid4()}.txt"
    unfinished = f"{folder}/.{target}.unfinished"
    with open(unfinished, "wb") as out:
        out.truncate(at)
    if ranges:
        work = [(k * BYTES_PER_TASK, pieces) for k, pieces in ranges.items()]
        spark.sparkContext.parallelize(work, len(work)).foreach(_write_range(unfinished, line_sep))
    # The empty file and its checksum were made above.
    for own in (made, f"{folder}/.{name}.crc"):
        if os.path.exists(own):
            os.remove(own)
    os.replace(unfinished, f"{folder}/{target}")
    with open(f"{folder}/_SUCCESS", "wb"):
        pass
