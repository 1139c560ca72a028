from __future__ import annotations

import collections

from logflow.cli import run
from tests.conftest import GOLDEN_EXPORT_CLICKS, GOLDEN_EXPORT_VISITS, GOLDEN_LOG, data_files, write_lines


def _file_lines(folder: str) -> list[str]:
    (only,) = data_files(folder)
    with open(only, encoding="utf-8") as f:
        return f.read().split("\n")[:-1]


def test_cli_jobs(spark, workdir):
    write_lines(f"{workdir}/logs/2015/11/15/access/h1/access.log-1", GOLDEN_LOG)
    write_lines(f"{workdir}/logs/2015/11/15/access/h1/access.log-2.gz", GOLDEN_LOG, compressed=True)
    write_lines(f"{workdir}/logs/2015/11/15/access/h1/access.log", ["live file, not read"])
    logs = f"{workdir}/logs"

    out = run(["export", "--logs", logs, "--parts", f"{workdir}/parts", "--out", f"{workdir}/csv"], spark)
    lines = _file_lines(out)
    assert collections.Counter(lines[:4]) == collections.Counter(GOLDEN_EXPORT_CLICKS * 2)
    assert collections.Counter(lines[4:]) == collections.Counter(GOLDEN_EXPORT_VISITS * 2)

    out = run(["status-report", "--logs", logs, "--out", f"{workdir}/status"], spark)
    assert _file_lines(out) == ['"GET",200,2', '"GET",302,4', '"GET",404,2', '"POST",200,2']

    out = run(["quarantine", "--logs", logs, "--out", f"{workdir}/q"], spark)
    bad = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert bad == [
        ("2015/11/15/access/h1/access.log-1", 8, "not a log line"),
        ("2015/11/15/access/h1/access.log-2.gz", 8, "not a log line"),
    ]

    out = run(["subscriber-clicks", "--paths", f"{logs}/*/*/*/access/*/access.log-1", "--out", f"{workdir}/s"], spark)
    assert spark.read.parquet(out).count() == 2

    out = run(["hourly-clicks", "--logs", logs, "--out", f"{workdir}/h"], spark)
    assert sorted((r.hour, r.clicks, r.subscribers) for r in spark.read.parquet(out).collect()) == [
        ("2015-11-15 15:00:00", 2, 1),
        ("2016-01-01 01:00:00", 2, 1),
    ]

    out = run(["click-report", "--gzip", f"{logs}/2015/11/15/access/h1/access.log-2.gz", "--out", f"{workdir}/c"], spark)
    assert spark.read.parquet(out).count() == 2

    out = run(["late-lines", "--logs", logs, "--out", f"{workdir}/late"], spark)
    assert spark.read.parquet(out).count() > 0


def test_cli_parts_only_export(spark, workdir):
    write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    out = run(["export", "--paths", f"{workdir}/in/access.log-*", "--parts", f"{workdir}/parts"], spark)
    assert out == f"{workdir}/parts"
    clicks = collections.Counter(r.value for r in spark.read.text(f"{out}/branch=0").collect())
    assert clicks == collections.Counter(GOLDEN_EXPORT_CLICKS)
