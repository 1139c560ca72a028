"""How many tasks the streams use to list many new log files."""

from __future__ import annotations

import pytest

from logflow.streaming import (
    start_click_report_stream,
    start_click_windows_stream,
    start_interaction_export_stream,
    start_status_counts_stream,
)
from tests.conftest import GOLDEN_LOG, write_lines

NOW = {"availableNow": True}


@pytest.fixture
def many_logs(workdir) -> str:
    for i in range(80):
        write_lines(f"{workdir}/in/access.log-{i}", GOLDEN_LOG)
    return f"{workdir}/in/access.log-*"


def most_tasks(spark, query) -> int:
    """The most tasks of any stage that the finished ``query`` ran."""
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    return max(info.numTasks for job in jobs for s in job.stageIds if (info := tracker.getStageInfo(s)))


def test_status_counts_list_with_few_tasks(spark, workdir, many_logs):
    query = start_status_counts_stream(spark, many_logs, f"{workdir}/out", f"{workdir}/ckpt", trigger=NOW)
    assert 1 < most_tasks(spark, query) <= 32


def test_click_windows_lists_with_few_tasks(spark, workdir, many_logs):
    query = start_click_windows_stream(spark, many_logs, f"{workdir}/out", f"{workdir}/ckpt", trigger=NOW)
    assert 1 < most_tasks(spark, query) <= 32


def test_click_report_lists_with_few_tasks(spark, workdir, many_logs):
    query = start_click_report_stream(spark, many_logs, f"{workdir}/out", f"{workdir}/ckpt", trigger=NOW)
    assert 1 < most_tasks(spark, query) <= 32


def test_interaction_export_lists_with_few_tasks(spark, workdir, many_logs):
    query = start_interaction_export_stream(spark, many_logs, f"{workdir}/out", f"{workdir}/ckpt", trigger=NOW)
    assert 1 < most_tasks(spark, query) <= 32
