from __future__ import annotations

import collections
import os
import re

from logflow.functions.csv import EXPORT_DIALECT, Quoting
from logflow.operators.parsing import parse_access_lines
from logflow.plans import export
from logflow.plans.export import ExportOptions, interaction_lines
from logflow.sinks import text as text_sinks
from logflow.sinks import consolidate_text, write_single_file, write_text_overwrite
from logflow.sources import read_log_lines
from tests.conftest import (
    GOLDEN_EXPORT_CLICKS,
    GOLDEN_EXPORT_VISITS,
    GOLDEN_LOG,
    data_files,
    plan_text,
    runs_python_per_row,
    write_lines,
)


def file_lines(folder: str) -> list[str]:
    files = data_files(folder)
    assert len(files) == 1, files
    with open(files[0], encoding="utf-8", newline="") as f:
        text = f.read()
    assert text == "" or text.endswith("\n")
    return text.split("\n")[:-1]


def check_golden(lines: list[str], clicks=GOLDEN_EXPORT_CLICKS, visits=GOLDEN_EXPORT_VISITS):
    head, tail = lines[: len(clicks)], lines[len(clicks):]
    assert collections.Counter(head) == collections.Counter(clicks)
    assert collections.Counter(tail) == collections.Counter(visits)


def test_golden_export_one_input(spark, workdir):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    out = export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out")
    check_golden(file_lines(out))
    # The parts stay, split by branch.
    assert os.path.isdir(f"{workdir}/parts/branch=0") and os.path.isdir(f"{workdir}/parts/branch=1")


def test_golden_export_over_many_files_keeps_clicks_first(spark, workdir):
    for i in range(6):
        gz = i % 2 == 1
        write_lines(f"{workdir}/in/access.log-{i}" + (".gz" if gz else ""), GOLDEN_LOG, compressed=gz)
    out = export.interaction_export(spark, f"{workdir}/in/access.log-*", f"{workdir}/parts", f"{workdir}/out")
    check_golden(file_lines(out), GOLDEN_EXPORT_CLICKS * 6, GOLDEN_EXPORT_VISITS * 6)


def test_separate_inputs_use_union(spark, workdir):
    clicks = write_lines(f"{workdir}/c/access.log-1", GOLDEN_LOG)
    visits = write_lines(f"{workdir}/v/access.log-1", GOLDEN_LOG[1:3])
    out = export.interaction_export(spark, clicks, f"{workdir}/parts", f"{workdir}/out", visit_logs=visits)
    check_golden(file_lines(out), GOLDEN_EXPORT_CLICKS, [GOLDEN_EXPORT_VISITS[1]])


def test_rerun_over_debris_leaves_one_clean_file(spark, workdir):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    parts, out = f"{workdir}/parts", f"{workdir}/out"
    export.interaction_export(spark, logs, parts, out)
    # Debris of a stopped run, made up for the test.
    for d in (parts, out):
        os.makedirs(f"{d}/_temporary/0", exist_ok=True)
        with open(f"{d}/part-99999-stopped.txt", "w") as f:
            f.write('"half\n')
    export.interaction_export(spark, logs, parts, out)
    check_golden(file_lines(out))
    assert not os.path.exists(f"{out}/_temporary")
    assert not os.path.exists(f"{parts}/part-99999-stopped.txt")


def test_tagged_and_minimal(spark, workdir):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    tagged = file_lines(
        export.interaction_export(
            spark, logs, f"{workdir}/p1", f"{workdir}/o1", options=ExportOptions(click_tag="C", visit_tag="V")
        )
    )
    assert all(line.endswith(',"C"') for line in tagged[:2])
    assert all(line.endswith(',"V"') for line in tagged[2:])
    minimal = file_lines(
        export.interaction_export(
            spark, logs, f"{workdir}/p2", f"{workdir}/o2",
            options=ExportOptions(dialect=EXPORT_DIALECT.with_quoting(Quoting.MINIMAL)),
        )
    )
    assert "2015-11-15 00:30:00,009900000002,\"Tab 7\"\" Browser\",/home,C" in minimal
    assert ",005500000007,curl/8.0,/ads/ckXphp,C" in minimal


def test_shared_input_is_scanned_once_and_stays_in_the_jvm(spark, workdir):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    lines = interaction_lines(parse_access_lines(read_log_lines(spark, logs)))
    plan = plan_text(lines)
    assert len(re.findall(r"^\(\d+\) Scan text", plan, re.M)) == 1
    assert "Exchange" not in plan
    assert not runs_python_per_row(lines)


def test_single_file_sinks(spark, workdir):
    df = spark.createDataFrame([(f"v{i}",) for i in range(100)] + [("",), ("v1",)], "value string").repartition(7)
    write_text_overwrite(df, f"{workdir}/parts")
    consolidate_text(spark, f"{workdir}/parts", f"{workdir}/one")
    got = file_lines(f"{workdir}/one")
    assert collections.Counter(got) == collections.Counter([f"v{i}" for i in range(100)] + ["", "v1"])
    assert len(data_files(f"{workdir}/parts")) > 1
    empty = spark.createDataFrame([], "value string")
    write_single_file(empty, f"{workdir}/one")
    assert file_lines(f"{workdir}/one") == []


def stage_sizes(spark, job) -> list[int]:
    """The numbers of tasks of the stages that ``job`` runs."""
    group = f"stages-{id(job)}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]


def test_many_tasks_fill_the_single_file(spark, workdir, monkeypatch):
    lines = [f"{i} é" for i in range(2000)] + ["", "a\rb"]
    write_text_overwrite(spark.createDataFrame([(x,) for x in lines], "value string").repartition(3), f"{workdir}/parts")
    with open(f"{workdir}/parts/part-9.txt", "w") as f:
        f.write("no line end")
    monkeypatch.setattr(text_sinks, "BYTES_PER_TASK", 1000, raising=False)
    assert max(stage_sizes(spark, lambda: consolidate_text(spark, f"{workdir}/parts", f"{workdir}/one"))) > 10
    assert collections.Counter(file_lines(f"{workdir}/one")) == collections.Counter([*lines, "no line end"])


def many_tasks(spark, monkeypatch, job) -> None:
    """Runs ``job`` and checks that its short output was copied by many tasks."""
    monkeypatch.setattr(text_sinks, "BYTES_PER_TASK", 100, raising=False)
    assert max(stage_sizes(spark, job)) >= 4


def test_many_tasks_copy_clicks_before_visits(spark, workdir, monkeypatch):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    many_tasks(spark, monkeypatch, lambda: export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out"))
    check_golden(file_lines(f"{workdir}/out"))


def test_many_tasks_replace_a_stopped_copy(spark, workdir, monkeypatch):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    # What a stopped copy leaves, made up for the test.
    write_lines(f"{workdir}/out/.part-00000-old.txt.unfinished", ['"half'])
    for _ in range(2):
        many_tasks(spark, monkeypatch, lambda: export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out"))
        check_golden(file_lines(f"{workdir}/out"))
    assert not [name for name in os.listdir(f"{workdir}/out") if name.endswith(".unfinished")]


def test_many_tasks_copy_tagged_rows(spark, workdir, monkeypatch):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    tags = ExportOptions(click_tag="C", visit_tag="V")
    many_tasks(spark, monkeypatch, lambda: export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out", options=tags))
    assert [line[-2] for line in file_lines(f"{workdir}/out")] == ["C"] * 2 + ["V"] * 5


def test_many_tasks_copy_minimal_quoting(spark, workdir, monkeypatch):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    minimal = ExportOptions(dialect=EXPORT_DIALECT.with_quoting(Quoting.MINIMAL))
    many_tasks(spark, monkeypatch, lambda: export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out", options=minimal))
    lines = file_lines(f"{workdir}/out")
    assert len(lines) == 7 and ",005500000007,curl/8.0,/ads/ckXphp,C" in lines[2:]


def test_many_tasks_copy_records(spark, workdir, monkeypatch):
    write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    parse_access_lines(read_log_lines(spark, f"{workdir}/in")).write.parquet(f"{workdir}/records")
    records = spark.read.parquet(f"{workdir}/records")
    many_tasks(spark, monkeypatch, lambda: export.export_interactions(spark, records, f"{workdir}/parts", f"{workdir}/out"))
    check_golden(file_lines(f"{workdir}/out"))


def test_parts_only_export(spark, workdir):
    logs = write_lines(f"{workdir}/in/access.log-1", GOLDEN_LOG)
    parts = export.interaction_export(spark, logs, f"{workdir}/parts", None)
    assert parts == f"{workdir}/parts"
    clicks = collections.Counter(r.value for r in spark.read.text(f"{parts}/branch=0").collect())
    visits = collections.Counter(r.value for r in spark.read.text(f"{parts}/branch=1").collect())
    assert clicks == collections.Counter(GOLDEN_EXPORT_CLICKS)
    assert visits == collections.Counter(GOLDEN_EXPORT_VISITS)


def test_export_with_no_identified_line_gives_one_empty_file(spark, workdir):
    # Made-up lines without any subscriber number.
    logs = write_lines(f"{workdir}/in/access.log-1", [GOLDEN_LOG[2], GOLDEN_LOG[7], ""])
    out = export.interaction_export(spark, logs, f"{workdir}/parts", f"{workdir}/out")
    assert file_lines(out) == []
