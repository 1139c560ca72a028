from __future__ import annotations

import collections
import os

import pytest
from pyspark.errors import AnalysisException

from logflow.sources import (
    archive_folder,
    read_archive_day,
    read_gzip_log,
    read_lines_with_position,
    read_log_lines,
    read_rotated_logs,
)
from tests.conftest import GOLDEN_LOG, write_lines

LINES_A = [f"line {i}" for i in range(50)] + ["", "line 7", "ünï ∞"]


def values(df):
    return collections.Counter(r.value for r in df.collect())


def test_glob_reads_plain_and_gzip_and_skips_decoy(spark, workdir):
    write_lines(f"{workdir}/access.log-1", LINES_A[:30])
    write_lines(f"{workdir}/access.log-2.gz", LINES_A[30:], compressed=True)
    write_lines(f"{workdir}/error.log-1", ["decoy"])
    write_lines(f"{workdir}/access.log", ["live"])
    got = values(read_log_lines(spark, f"{workdir}/access.log-*"))
    assert got == collections.Counter(LINES_A)


def test_gzip_file(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1.gz", LINES_A, compressed=True)
    assert values(read_gzip_log(spark, path)) == collections.Counter(LINES_A)
    assert values(read_gzip_log(spark, path, partitions=3)) == collections.Counter(LINES_A)


def test_missing_path_or_empty_pattern_is_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        read_gzip_log(spark, f"{workdir}/nothing.gz").count()
    with pytest.raises(AnalysisException):
        read_log_lines(spark, f"{workdir}/access.log-*").count()


def test_carriage_return_stays_inside_its_line(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1", ["a\rb", "c"])
    assert values(read_log_lines(spark, path)) == collections.Counter(["a\rb", "c"])


def _archive(root: str) -> None:
    for day in ("15", "16"):
        for host in ("h1", "h2", "h10"):
            folder = f"{root}/2015/11/{day}/access/{host}"
            write_lines(f"{folder}/access.log-2015-11-{day}-1", GOLDEN_LOG)
            write_lines(f"{folder}/access.log-2015-11-{day}-2.gz", GOLDEN_LOG, compressed=True)
            write_lines(f"{folder}/access.log", GOLDEN_LOG[:2])
            write_lines(f"{folder}/error.log-2015-11-{day}", ["error line"])


def test_archive_day_and_host(spark, workdir):
    _archive(workdir)
    one = read_archive_day(spark, workdir, "2015-11-15", "h1")
    assert one.count() == 2 * len(GOLDEN_LOG) + 2 + 1
    day = read_archive_day(spark, workdir, "2015-11-15")
    assert day.count() == 3 * (2 * len(GOLDEN_LOG) + 2 + 1)
    assert archive_folder("s3a://bucket/logs", "2016-03-05", "h") == "s3a://bucket/logs/2016/03/05/access/h"
    assert archive_folder("/logs/", "2016-03-05") == "/logs/2016/03/05/access"


def test_archive_empty_folder_is_an_error(spark, workdir):
    _archive(workdir)
    os.makedirs(f"{workdir}/2015/11/17/access/h1")
    with pytest.raises(FileNotFoundError):
        read_archive_day(spark, workdir, "2015-11-17", "h1").count()
    with pytest.raises(AnalysisException):
        read_archive_day(spark, workdir, "2015-11-15", "h").count()
    with pytest.raises(FileNotFoundError):
        read_rotated_logs(spark, f"{workdir}/2015/11/17")
    # A folder holding only empty files is an empty input, not an error.
    write_lines(f"{workdir}/2015/11/18/access/h1/access.log-empty", [])
    assert read_archive_day(spark, workdir, "2015-11-18", "h1").count() == 0


def test_rotated_logs_of_the_archive(spark, workdir):
    _archive(workdir)
    got = values(read_rotated_logs(spark, workdir))
    assert got == collections.Counter({v: 12 for v in GOLDEN_LOG})


def test_line_positions_across_split_plain_files(spark, workdir):
    # Plain files big enough to be cut into several ranges, plus gzip and
    # small files packed together into one task.
    big = [f"{i:06d} " + "x" * (i % 97) for i in range(20000)]
    write_lines(f"{workdir}/a/access.log-big", big)
    write_lines(f"{workdir}/a/access.log-small", ["s1", "", "s3"])
    write_lines(f"{workdir}/a/access.log-z.gz", big[:5000], compressed=True)
    write_lines(f"{workdir}/a/access.log-empty", [])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = read_lines_with_position(spark, f"{workdir}/a/access.log-*", root=workdir)
        assert read_log_lines(spark, f"{workdir}/a/access.log-*").rdd.getNumPartitions() > 4
        got = sorted((r.path, r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(
        [("a/access.log-big", i + 1, v) for i, v in enumerate(big)]
        + [("a/access.log-small", i + 1, v) for i, v in enumerate(["s1", "", "s3"])]
        + [("a/access.log-z.gz", i + 1, v) for i, v in enumerate(big[:5000])]
    )
    assert got == want


def test_gzip_log_spread_before_parsing(spark, workdir):
    from logflow.operators.parsing import parse_access_lines

    path = write_lines(f"{workdir}/access.log-1.gz", GOLDEN_LOG * 50, compressed=True)
    spread = read_gzip_log(spark, path, partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert parse_access_lines(spread).count() == 7 * 50
