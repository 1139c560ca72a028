"""Results that late files, old caches and line breaks inside records must not spoil."""

from __future__ import annotations

import os
import time

import pytest

from logflow.operators import LineLayout, parse_access_lines
from logflow.plans import logs
from logflow.sinks.text import consolidate_text
from logflow.streaming.jobs import stream_log_lines

from .conftest import GOLDEN_LOG, write_lines


def test_stream_takes_files_dated_long_before_the_newest(spark, workdir):
    def deliver() -> None:
        query = (
            stream_log_lines(spark, f"{workdir}/in/*")
            .writeStream.option("checkpointLocation", f"{workdir}/state")
            .trigger(availableNow=True)
            .format("parquet")
            .start(f"{workdir}/out")
        )
        query.awaitTermination()

    write_lines(f"{workdir}/in/new", ["a", "b"])
    deliver()
    old = write_lines(f"{workdir}/in/old", ["c"])
    os.utime(old, (time.time() - 10 * 86400,) * 2)
    deliver()
    assert sorted(r.value for r in spark.read.parquet(f"{workdir}/out").collect()) == ["a", "b", "c"]


def test_report_sees_files_that_arrive_after_an_earlier_report(spark, workdir):
    from datetime import date

    folder = f"{workdir}/2015/11/15/access/h1"
    write_lines(f"{folder}/access.log-1", GOLDEN_LOG)
    first = logs.click_report_archive(spark, workdir, date(2015, 11, 15), "h1").count()
    write_lines(f"{folder}/access.log-2", GOLDEN_LOG)
    assert first and logs.click_report_archive(spark, workdir, date(2015, 11, 15), "h1").count() == 2 * first


def test_single_file_keeps_records_with_line_breaks_whole(spark, workdir):
    # Made-up records of two lines each, in parts that are read in many splits.
    records = [f'"{i}\nsecond line of {i}"' for i in range(3000)]
    spark.createDataFrame([(r,) for r in records], "value string").repartition(5).write.text(f"{workdir}/parts")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        consolidate_text(spark, f"{workdir}/parts", f"{workdir}/one")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    (name,) = [n for n in os.listdir(f"{workdir}/one") if n.startswith("part-")]
    with open(f"{workdir}/one/{name}") as f:
        lines = f.read().splitlines()
    assert sorted("\n".join(pair) for pair in zip(lines[::2], lines[1::2])) == sorted(records)


def test_layout_must_cover_the_whole_line(spark):
    layout = LineLayout(line_pattern=r"(\S+) (\S+)", groups=("remote_addr", "date_time"))
    with pytest.raises(ValueError):
        parse_access_lines(spark.createDataFrame([("x a b y",)], "value string"), layout=layout)
