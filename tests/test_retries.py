"""Failed and retried tasks must give exactly the rows a clean run gives.

The checks run in one separate Spark process that allows task retries
(``local[2,3]``) and makes some first attempts fail on purpose.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import subprocess
import sys
import textwrap

import pytest

from tests.conftest import GOLDEN_EXPORT_CLICKS, GOLDEN_EXPORT_VISITS, GOLDEN_LOG, write_lines

# The folder holding the logflow package, for the Spark process started here.
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import glob, json, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from logflow.plans.export import interaction_export
    from logflow.plans.lateness import late_lines
    from logflow.sources import read_lines_with_position, read_log_lines

    folder = sys.argv[1]
    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.files.maxPartitionBytes", "16384").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def failing_first_try(tag, partitions):
        @F.udf("boolean")
        def check(v):
            ctx = TaskContext.get()
            if ctx.attemptNumber() == 0 and ctx.partitionId() in partitions:
                open(f"{folder}/failed-{tag}-{ctx.stageId()}-{ctx.partitionId()}", "w").close()
                raise RuntimeError("made-up task failure for the test")
            return True
        return check

    out = {}
    positions = read_lines_with_position(spark, folder + "/pos/access.log-*", root=folder + "/pos")
    rows = positions.where(failing_first_try("pos", (0, 2))("value")).collect()
    out["positions"] = sorted([r.path, r.line_no, r.value] for r in rows)

    lines = read_log_lines(spark, folder + "/late/access.log-*").where(failing_first_try("late", (1,))("value"))
    out["late"] = sorted([r.path, r.line_no, r.seconds_late] for r in late_lines(spark, lines, root=folder + "/late").collect())

    lines = read_log_lines(spark, folder + "/export/access.log-*").where(failing_first_try("export", (1,))("value"))
    target = interaction_export(spark, lines, folder + "/parts", folder + "/out")
    files = [f for f in glob.glob(target + "/*") if not f.split("/")[-1].startswith(("_", "."))]
    out["export"] = open(files[0], encoding="utf-8").read().split("\\n")[:-1] if len(files) == 1 else files
    print(json.dumps(out))
    """
)

POSITION_LINES = {f"access.log-{f}": [f"{f}-{i:05d} " + "y" * (i % 50) for i in range(2000)] for f in range(2)}
START = dt.datetime(2016, 3, 5, 10, 0, 0)
LATE_TIMES = [START + dt.timedelta(seconds=i if i % 7 else i - 600) for i in range(1500)]
EXPORT_FILES, EXPORT_COPIES = 40, 20


@pytest.fixture(scope="module")
def retried(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("retries"))
    for name, values in POSITION_LINES.items():
        write_lines(f"{folder}/pos/{name}", values)
    # Made-up request lines; only the time matters here.
    write_lines(
        f"{folder}/late/access.log-1",
        [f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.1" 200 5 "-" "ua" "1" "-"' for t in LATE_TIMES],
    )
    for f in range(EXPORT_FILES):
        write_lines(f"{folder}/export/access.log-{f:02d}", GOLDEN_LOG * EXPORT_COPIES)
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, folder], capture_output=True, text=True, timeout=900, env=env
    )
    assert done.returncode == 0, done.stderr[-2000:]
    failures = sorted(n for n in os.listdir(folder) if n.startswith("failed-"))
    return json.loads(done.stdout.strip().splitlines()[-1]), failures


def test_line_numbers_survive_task_retries(retried):
    out, failures = retried
    want = sorted([name, i + 1, v] for name, values in POSITION_LINES.items() for i, v in enumerate(values))
    assert out["positions"] == want
    # The made-up failures did happen, and their tasks were retried.
    assert any(n.startswith("failed-pos-") for n in failures)


def test_late_lines_survive_task_retries(retried):
    out, failures = retried
    want, latest = [], None
    for i, t in enumerate(LATE_TIMES, start=1):
        if latest is not None and t < latest:
            want.append(["access.log-1", i, int((latest - t).total_seconds())])
        latest = t if latest is None or t > latest else latest
    assert want and out["late"] == sorted(want)
    assert any(n.startswith("failed-late-") for n in failures)


def test_export_survives_task_retries(retried):
    out, failures = retried
    copies = EXPORT_FILES * EXPORT_COPIES
    n_clicks = len(GOLDEN_EXPORT_CLICKS) * copies
    assert collections.Counter(out["export"][:n_clicks]) == collections.Counter(GOLDEN_EXPORT_CLICKS * copies)
    assert collections.Counter(out["export"][n_clicks:]) == collections.Counter(GOLDEN_EXPORT_VISITS * copies)
    assert any(n.startswith("failed-export-") for n in failures)
