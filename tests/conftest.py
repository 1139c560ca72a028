from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir(spark, tmp_path_factory) -> str:
    """A fresh folder for one test's files."""
    return str(tmp_path_factory.mktemp("work"))


# Eight access-log lines: seven parse, the last is not a log line. The
# addresses, numbers and agents are made up for the tests.
GOLDEN_LOG = [
    '192.0.2.1 - - [15/Nov/2015:13:05:09 -0200] "GET /ads/ck.php?b=1 HTTP/1.1" 302 0 "-" "Mozilla/5.0 (KHTML, like Gecko)" "005500000001" "009900000001"',
    '192.0.2.2 - - [15/Nov/2015:00:30:00 +0000] "GET /home HTTP/1.1" 200 512 "-" "Tab 7" Browser" "-" "009900000002"',
    '192.0.2.3 - - [15/Nov/2015:10:00:00 +0000] "GET /ads/ck.php HTTP/1.1" 302 0 "-" "curl/8.0" "-" "-"',
    '192.0.2.4 - - [29/Dec/2015:10:00:00 +0000] "-" 400 0 "-" "-" "005500000004" "-"',
    '192.0.2.5 - - [29/Dec/2015:10:00:00 +0000] "-" 400 0 "-" "-" "-" "009900000005"',
    '192.0.2.6 - - [31/Dec/2015:23:30:00 -0200] "POST /track.php HTTP/1.1" 200 7 "-" " padded " "005500000006" "-"',
    '192.0.2.7 - - [31/Feb/2015:10:00:00 +0000] "GET /ads/ckXphp HTTP/1.1" 404 0 "-" "curl/8.0" "005500000007" "-"',
    "not a log line",
]

# The export of GOLDEN_LOG used as both click and visit input: clicks first.
GOLDEN_EXPORT_CLICKS = [
    '"2015-11-15 15:05:09","005500000001","Mozilla/5.0 (KHTML, like Gecko)","/ads/ck.php?b=1","C"',
    '"2016-01-01 01:30:00","005500000006"," padded ","/track.php","C"',
]
GOLDEN_EXPORT_VISITS = [
    '"2015-11-15 15:05:09","005500000001","Mozilla/5.0 (KHTML, like Gecko)","/ads/ck.php?b=1","C"',
    '"2015-11-15 00:30:00","009900000002","Tab 7"" Browser","/home","C"',
    '"2015-12-29 10:00:00","005500000004","-","","C"',
    '"2016-01-01 01:30:00","005500000006"," padded ","/track.php","C"',
    '"","005500000007","curl/8.0","/ads/ckXphp","C"',
]


def write_lines(path: str, lines: list[str], compressed: bool = False) -> str:
    import gzip

    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    with (gzip.open(path, "wb") if compressed else open(path, "wb")) as f:
        f.write(data)
    return path


def data_files(folder: str) -> list[str]:
    """Data files a reader would see in a Spark output folder (no markers, no hidden files)."""
    out = []
    for dirpath, _, names in os.walk(folder):
        out.extend(
            os.path.join(dirpath, n) for n in names if not n.startswith((".", "_"))
        )
    return sorted(out)


def plan_text(df, mode: str = "formatted") -> str:
    """What ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


PYTHON_STEPS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "pythonUDF")


def runs_python_per_row(df) -> bool:
    """True when the physical plan evaluates Python functions on rows."""
    plan = plan_text(df)
    return any(step in plan for step in PYTHON_STEPS)
