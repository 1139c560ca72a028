from __future__ import annotations

import datetime as dt
import random

from logflow.plans.lateness import LATE_LINE_COLUMNS, late_lines
from tests.conftest import runs_python_per_row, write_lines


def _line(t: dt.datetime | None) -> str:
    # Made-up request lines; only the time matters here.
    stamp = "garbled" if t is None else t.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'10.0.0.1 - - [{stamp}] "GET /x HTTP/1.1" 200 5 "-" "ua" "1" "-"'


def brute_force(files: dict[str, list[dt.datetime | None]], tolerance: int):
    out = []
    for path, times in files.items():
        latest = None
        for i, t in enumerate(times, start=1):
            if t is None:
                continue
            if latest is not None and (latest - t).total_seconds() > tolerance:
                out.append((path, i, str(t), str(latest), int((latest - t).total_seconds())))
            latest = t if latest is None or t > latest else latest
    return sorted(out)


def test_late_lines_across_file_ranges_match_brute_force(spark, workdir):
    rng = random.Random(7)
    start = dt.datetime(2016, 3, 5, 10, 0, 0)
    files = {}
    for f in range(3):
        times, t = [], start
        for _ in range(3000):
            t += dt.timedelta(seconds=rng.randint(0, 5))
            r = rng.random()
            times.append(None if r < 0.02 else t - dt.timedelta(seconds=rng.randint(1, 1800)) if r < 0.06 else t)
        path = f"logs/access.log-{f}" + (".gz" if f == 2 else "")
        files[path] = times
        write_lines(f"{workdir}/{path}", [_line(x) for x in times] + ["not a log line"], compressed=path.endswith(".gz"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(32 * 1024))
    try:
        for tolerance, chunk in ((0, 700), (600, 10**6)):
            df = late_lines(spark, f"{workdir}/logs/access.log-*", root=workdir, tolerance_seconds=tolerance, chunk_lines=chunk)
            got = sorted(tuple(r) for r in df.collect())
            assert got == brute_force(files, tolerance)
            assert len(got) > 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert tuple(df.columns) == LATE_LINE_COLUMNS
    assert not runs_python_per_row(df)
