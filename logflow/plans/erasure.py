"""Erase subscribers: a copy of a log archive without the lines that mention them.

A deletion request names subscriber numbers. Every file of the archive is
copied under its own relative path, plain files plain and gzip files gzip,
without the lines that hold a listed number anywhere, whether the line parses
or not. All other lines keep their bytes and their order, and a file that loses
all its lines stays as an empty file.

Spark lists the files and deals them out, a few to each task. A task streams its
files, a few megabytes at a time, and gives a file its name only once it is complete,
so a repeated task starts its files again and no half-written file is ever seen.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.logs import relative_path
from logflow.sources.staging import stored

#: Lines are read and written about so many bytes at a time.
BYTES_AT_ONCE = 4_000_000

#: About so many files are copied by one task, more only in archives of very many files.
FILES_PER_TASK = 16
MOST_TASKS = 5000

#: So few numbers are faster searched for one by one.
FEW_NUMBERS = 8


def mentions(numbers: Iterable[str]) -> Callable[[bytes], bool]:
    """A test whether a line holds one of ``numbers``, also within a longer run of digits.

    Places where a number could stand are found by its length and characters
    and looked up, so a long list costs no more than a short one.
    """
    listed = {number.encode() for number in numbers}
    if b"" in listed:
        raise ValueError("an empty number would match every line")
    if len(listed) <= FEW_NUMBERS:
        return lambda line: any(number in line for number in listed)
    patterns = []
    for size in sorted({len(number) for number in listed}):
        used = b"".join(re.escape(bytes([c])) for c in sorted({c for number in listed if len(number) == size for c in number}))
        patterns.append(re.compile(b"(?=([%s]{%d}))" % (used, size)))
    return lambda line: any(found in listed for pattern in patterns for found in pattern.findall(line))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop path."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


def _copy(source: str, target: str, erased: Callable[[bytes], bool]) -> tuple[int, int]:
    """Copies one file without the erased lines; returns how many lines stay and how many go."""
    (files, path), (new_files, new_path) = _open(source), _open(target)
    folder, _, name = new_path.rpartition("/")
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    new_files.create_dir(folder, recursive=True)
    kept = removed = 0
    with files.open_input_stream(path, compression=None) as raw, new_files.open_output_stream(unfinished, compression=None) as out:
        zipped = name.endswith(".gz")
        lines_in = gzip.GzipFile(fileobj=raw) if zipped else io.BufferedReader(raw)
        lines_out = gzip.GzipFile(filename="", mode="wb", compresslevel=6, fileobj=out, mtime=0) if zipped else out
        while lines := lines_in.readlines(BYTES_AT_ONCE):
            stay = [line for line in lines if not erased(line)]
            lines_out.write(b"".join(stay))
            kept += len(stay)
            removed += len(lines) - len(stay)
        if zipped:
            lines_out.close()
    new_files.move(unfinished, new_path)
    return kept, removed


def erase_subscribers(spark: SparkSession, root: str, target: str, numbers: Iterable[str]) -> DataFrame:
    """Copies the archive under ``root`` to ``target`` without the lines that mention one of ``numbers``.

    Returns one row per file: ``path`` below both folders, and the numbers of
    ``kept`` and ``removed`` lines. The archive itself is left as it is, an empty
    list removes nothing, and cleaning the copy again changes nothing. Hidden
    files, which Spark's readers skip too, are not copied. Both folders must be
    open to all executors.
    """
    root, target = root.rstrip("/"), target.rstrip("/")
    if f"{_open(target)[1]}/".startswith(f"{_open(root)[1]}/"):
        raise ValueError("the copy can't lie in the archive itself")
    numbers = sorted(set(numbers))
    mentions(numbers)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        erased = mentions(numbers)
        for batch in batches:
            for path in batch["path"].to_pylist():
                counts = _copy(f"{root}/{path}", f"{target}/{path}", erased)
                yield pa.RecordBatch.from_pylist([{"path": path, "kept": counts[0], "removed": counts[1]}])

    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).inputFiles()
    uris = spark.createDataFrame([(uri,) for uri in listed], "uri string")
    uris = uris.repartition(max(1, min(len(listed) // FILES_PER_TASK, MOST_TASKS)))
    paths = uris.select(relative_path(F.col("uri"), root).alias("path"))
    return stored(paths.mapInArrow(copy, "path string, kept long, removed long"))
