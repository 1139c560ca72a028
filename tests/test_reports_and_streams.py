from __future__ import annotations

import collections
import os
import shutil

from logflow.operators.interactions import click_interactions
from logflow.operators.parsing import parse_access_lines
from logflow.operators.reports import verb_status_report
from logflow.plans import logs, quarantine
from logflow.sources import read_log_lines
from logflow.streaming import (
    read_status_counts,
    start_click_report_stream,
    start_interaction_export_stream,
    start_status_counts_stream,
)
from tests.conftest import (
    GOLDEN_EXPORT_CLICKS,
    GOLDEN_EXPORT_VISITS,
    GOLDEN_LOG,
    plan_text,
    runs_python_per_row,
    write_lines,
)

GOLDEN_STATUS = [("GET", "200", 1), ("GET", "302", 2), ("GET", "404", 1), ("POST", "200", 1)]


def test_click_report_sql_over_gzip(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1.gz", GOLDEN_LOG, compressed=True)
    rows = logs.click_report_gzip(spark, path).collect()
    assert [(r.event_time, r.mobile_number, r.url) for r in rows] == [
        ("2015-11-15 15:05:09", "005500000001", "/ads/ck.php?b=1"),
        ("2016-01-01 01:30:00", "005500000006", "/track.php"),
    ]
    # Later statements read the files anew.
    assert not spark.catalog.isCached("logs")
    assert spark.sql("SELECT count(*) FROM logs").first()[0] == 7


def test_later_statements_read_the_stored_rows_not_the_log(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1.gz", GOLDEN_LOG, compressed=True)
    report = logs.click_report_gzip(spark, path, store_dir=f"{workdir}/parsed")
    first = sorted(map(tuple, report.collect()))
    os.rename(path, f"{path}.away")
    again = spark.sql("SELECT count(*) AS n FROM logs")
    assert first and sorted(map(tuple, report.collect())) == first and again.first().n == 7
    assert all("/parsed/" in f for f in spark.table("logs").inputFiles())
    # A rerun replaces the stored rows.
    os.rename(f"{path}.away", path)
    logs.click_report_gzip(spark, path, store_dir=f"{workdir}/parsed")
    assert spark.table("logs").count() == 7


def test_release_logs_drops_table_and_kept_rows(spark, workdir):
    from pyspark import StorageLevel

    from logflow.plans.sql_reports import register_parsed_logs, release_logs

    path = write_lines(f"{workdir}/access.log-1", GOLDEN_LOG)
    register_parsed_logs(spark, spark.read.text(path), storage_level=StorageLevel.DISK_ONLY).count()
    assert spark.catalog.isCached("logs")
    release_logs(spark)
    assert not spark.catalog.tableExists("logs")


def test_sql_and_dataframe_reports_agree(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1", GOLDEN_LOG)
    sql_rows = logs.status_report_gzip(spark, path).collect()
    df_rows = verb_status_report(parse_access_lines(read_log_lines(spark, path))).collect()
    assert [tuple(r) for r in sql_rows] == GOLDEN_STATUS == [tuple(r) for r in df_rows]
    report = logs.click_report_gzip(spark, path)
    assert not runs_python_per_row(report)


def test_archive_reports_select_by_folder(spark, workdir):
    write_lines(f"{workdir}/2015/11/15/access/h1/access.log-a", GOLDEN_LOG)
    write_lines(f"{workdir}/2015/11/15/access/h1/error.log-a", ["[error] made-up error line"])
    write_lines(f"{workdir}/2015/11/15/access/h2/access.log-a", GOLDEN_LOG)
    write_lines(f"{workdir}/2015/11/16/access/h1/access.log-a", GOLDEN_LOG)
    status = logs.archive_status_report(spark, workdir, "2015-11-15", "h1").collect()
    assert [tuple(r) for r in status] == GOLDEN_STATUS
    clicks = logs.click_report_archive(spark, workdir, "2015-11-15", "h1").collect()
    assert len(clicks) == 2


def test_quarantine_accounts_for_every_line(spark, workdir):
    # Made-up broken lines: an empty one, a truncated one and junk.
    write_lines(f"{workdir}/d/access.log-1", GOLDEN_LOG + ["", "truncated line [05/Mar"])
    write_lines(f"{workdir}/d/access.log-2.gz", ["junk"] + GOLDEN_LOG, compressed=True)
    bad = quarantine.quarantine_unparsed_lines(
        spark, f"{workdir}/d/access.log-*", f"{workdir}/q", parsed_dir=f"{workdir}/p", root=workdir
    )
    got = sorted(tuple(r) for r in bad.collect())
    assert got == [
        ("d/access.log-1", 8, "not a log line"),
        ("d/access.log-1", 9, ""),
        ("d/access.log-1", 10, "truncated line [05/Mar"),
        ("d/access.log-2.gz", 1, "junk"),
        ("d/access.log-2.gz", 9, "not a log line"),
    ]
    assert spark.read.parquet(f"{workdir}/p").count() + len(got) == 10 + 9


def _deliver(src: str, dst_root: str, name: str) -> None:
    dst = os.path.join(dst_root, "2015/11/15/access/h1", name)
    os.makedirs(os.path.dirname(dst), exist_ok=True)
    shutil.copyfile(src, dst + ".incoming")
    os.replace(dst + ".incoming", dst)


def test_streams_survive_restarts_without_doubling(spark, workdir):
    src = write_lines(f"{workdir}/src/golden.log", GOLDEN_LOG)
    src_gz = write_lines(f"{workdir}/src/golden.log.gz", GOLDEN_LOG, compressed=True)
    watch = f"{workdir}/watch"
    pattern = f"{watch}/*/*/*/access/*/access.log-*"
    out = {k: f"{workdir}/{k}" for k in ("export", "clicks", "status")}
    ckpt = {k: f"{workdir}/ckpt-{k}" for k in out}

    def run_all():
        for q in (
            start_interaction_export_stream(spark, pattern, out["export"], ckpt["export"], trigger={"availableNow": True}),
            start_click_report_stream(spark, pattern, out["clicks"], ckpt["clicks"], trigger={"availableNow": True}),
            start_status_counts_stream(
                spark, pattern, out["status"], ckpt["status"], trigger={"availableNow": True},
                max_files_per_trigger=1, snapshot_every=2,
            ),
        ):
            q.awaitTermination()
            assert q.exception() is None

    _deliver(src, watch, "access.log-1")
    run_all()
    run_all()  # a restart with nothing new must not repeat anything
    _deliver(src_gz, watch, "access.log-2.gz")
    _deliver(src, watch, "access.log-3")
    run_all()

    lines = collections.Counter(r.value for r in spark.read.text(out["export"]).collect())
    assert lines == collections.Counter((GOLDEN_EXPORT_CLICKS + GOLDEN_EXPORT_VISITS) * 3)
    assert spark.read.parquet(out["clicks"]).count() == 2 * 3
    counts = sorted(tuple(r) for r in read_status_counts(spark, out["status"]).collect())
    assert counts == [(v, s, n * 3) for v, s, n in GOLDEN_STATUS]
    # One file per micro-batch: batches 0, 1, 2; a snapshot every 2 batches.
    snapshots = sorted(r.batch_id for r in spark.read.parquet(out["status"] + "/snapshots").select("batch_id").distinct().collect())
    assert snapshots == [2]
    as_of_snapshot = sorted(tuple(r) for r in spark.read.parquet(out["status"] + "/snapshots/batch_id=2").collect())
    assert as_of_snapshot == counts


def test_click_interactions_plan_is_one_stage(spark, workdir):
    path = write_lines(f"{workdir}/access.log-1", GOLDEN_LOG)
    df = click_interactions(parse_access_lines(read_log_lines(spark, path)))
    assert df.count() == 2
    plan = plan_text(df)
    assert "Exchange" not in plan
    assert not runs_python_per_row(df)


def test_subscriber_click_summary_matches_brute_force(spark, workdir):
    from logflow.operators.reports import subscriber_click_summary

    # Made-up extra lines: a second click by the first subscriber, one with an
    # unreadable time, and one with a null-looking fallback number.
    extra = [
        '192.0.2.9 - - [16/Nov/2015:08:00:00 +0100] "GET /ads/ck.php?b=2 HTTP/1.1" 302 0 "-" "ua" "005500000001" "-"',
        '192.0.2.9 - - [5/Nov/2015:08:00:00 +0100] "GET /ads/ck.php?b=3 HTTP/1.1" 302 0 "-" "ua" "005500000001" "-"',
        '192.0.2.9 - - [16/Nov/2015:08:00:00 +0100] "GET /ads/ck.php HTTP/1.1" 302 0 "-" "ua" "-" "009900000009"',
    ]
    path = write_lines(f"{workdir}/access.log-1", GOLDEN_LOG + extra)
    parsed = parse_access_lines(read_log_lines(spark, path))
    got = sorted(tuple(r) for r in subscriber_click_summary(parsed).collect())

    rows = click_interactions(parsed).select("mobile_number", "event_time").collect()
    brute: dict = {}
    for r in rows:
        n, first, last = brute.get(r.mobile_number, (0, None, None))
        t = r.event_time
        first = t if first is None or (t is not None and t < first) else first
        last = t if last is None or (t is not None and t > last) else last
        brute[r.mobile_number] = (n + 1, first, last)
    want = sorted((k, *v) for k, v in brute.items())
    assert got == want
    assert ("005500000001", 3, "2015-11-15 15:05:09", "2015-11-16 07:00:00") in got


def test_hourly_clicks_match_brute_force_in_any_session_zone(spark, workdir):
    from logflow.operators.reports import hourly_clicks

    # Made-up click lines: two subscribers, one clicking twice, across hours.
    def click(t, number):
        return f'10.0.0.1 - - [{t}] "GET /ads/ck.php HTTP/1.1" 302 0 "-" "ua" "{number}" "-"'

    lines = [
        click("05/Mar/2016:10:15:00 -0300", "55001"),
        click("05/Mar/2016:13:45:00 +0000", "55001"),
        click("05/Mar/2016:19:20:00 +0530", "55002"),
        click("05/Mar/2016:14:05:00 +0000", "55002"),
        click("5/Mar/2016:14:05:00 +0000", "55003"),
    ]
    path = write_lines(f"{workdir}/access.log-1", lines)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted((tuple(r) for r in hourly_clicks(parse_access_lines(read_log_lines(spark, path))).collect()), key=repr)
            assert got == sorted([("2016-03-05 13:00:00", 3, 2), ("2016-03-05 14:00:00", 1, 1), (None, 1, 1)], key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
