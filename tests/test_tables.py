"""Jobs over the stored tables, compared with the SQL that states their rows."""

from __future__ import annotations

import collections
import math

import duckdb
import pytest

from logflow.plans import access, records
from tests.conftest import runs_python_per_row

TABLES = ("log_files", "access_lines", "log_records")

JOBS = {
    "identified_loose": (records.identified_loose, records.IDENTIFIED_LOOSE_EXPECTED_SQL),
    "identified_strict": (records.identified_strict, records.IDENTIFIED_STRICT_EXPECTED_SQL),
    "click_requests": (records.click_requests, records.CLICK_REQUESTS_EXPECTED_SQL),
    "identity_filter_disagreement": (
        records.identity_filter_disagreement,
        records.IDENTITY_FILTER_DISAGREEMENT_EXPECTED_SQL,
    ),
    "resolve_mobile_number": (records.resolve_mobile_number, records.RESOLVE_MOBILE_NUMBER_EXPECTED_SQL),
    "reformat_log_time": (records.reformat_log_time, records.REFORMAT_LOG_TIME_EXPECTED_SQL),
    "invalid_log_times": (records.invalid_log_times, records.INVALID_LOG_TIMES_EXPECTED_SQL),
    "sql_format_log_time": (records.sql_format_log_time, records.SQL_FORMAT_LOG_TIME_EXPECTED_SQL),
    "project_interactions": (records.project_interactions, records.PROJECT_INTERACTIONS_EXPECTED_SQL),
    "union_clicks_visits": (records.union_clicks_visits, records.UNION_CLICKS_VISITS_EXPECTED_SQL),
    "records_click_report": (records.records_click_report, records.RECORDS_CLICK_REPORT_EXPECTED_SQL),
    "count_by_verb_status": (records.count_by_verb_status, records.COUNT_BY_VERB_STATUS_EXPECTED_SQL),
    "order_by_verb": (records.order_by_verb, records.ORDER_BY_VERB_EXPECTED_SQL),
    "csv_quote_all": (records.csv_quote_all, records.CSV_QUOTE_ALL_EXPECTED_SQL),
    "csv_quote_minimal": (records.csv_quote_minimal, records.CSV_QUOTE_MINIMAL_EXPECTED_SQL),
    "csv_quote_none": (records.csv_quote_none, records.CSV_QUOTE_NONE_EXPECTED_SQL),
    "csv_quote_nonnumeric": (records.csv_quote_nonnumeric, records.CSV_QUOTE_NONNUMERIC_EXPECTED_SQL),
    "csv_render_rows": (records.csv_render_rows, records.CSV_RENDER_ROWS_EXPECTED_SQL),
    "csv_custom_dialect": (records.csv_custom_dialect, records.CSV_CUSTOM_DIALECT_EXPECTED_SQL),
    "parse_access_lines": (access.parsed_access_lines, access.PARSED_ACCESS_LINES_EXPECTED_SQL),
    "sql_over_logs": (access.sql_over_logs, access.PARSED_ACCESS_LINES_EXPECTED_SQL),
}


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = JOBS[name]
    df = job(spark, folder)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = collections.Counter(_norm(r) for r in rel.fetchall())
    got_rows = df.collect()
    assert list(df.columns) == want_cols
    assert collections.Counter(_norm(tuple(r)) for r in got_rows) == want
    assert not runs_python_per_row(df)


def test_ordered_report_is_in_verb_order(spark, tables):
    folder, _ = tables
    verbs = [r.verb for r in records.order_by_verb(spark, folder).collect()]
    assert verbs == sorted(verbs, key=lambda v: (v is not None, v or ""))


def test_preview_rows_is_a_sub_multiset_of_click_records(spark, tables):
    folder, con = tables
    clicks = collections.Counter(
        _norm(r)
        for r in con.execute(
            "SELECT * FROM log_records WHERE verb IS NOT NULL AND contains(url, 'ck.php')"
        ).fetchall()
    )
    for n in (1, 3, 10_000):
        got = collections.Counter(_norm(tuple(r)) for r in records.preview_rows(spark, folder, n).collect())
        assert sum(got.values()) == min(n, sum(clicks.values()))
        assert not got - clicks
    a = records.preview_rows(spark, folder, 3, repeatable=True).collect()
    b = records.preview_rows(spark, folder, 3, repeatable=True).collect()
    assert a == b


def test_one_row_per_record_even_for_copies(spark, tables):
    folder, con = tables
    n = con.execute("SELECT count(DISTINCT record_id) FROM log_records").fetchone()[0]
    for job in (records.csv_quote_all, records.reformat_log_time, records.csv_render_rows):
        df = job(spark, folder)
        assert df.count() == n == df.select("record_id").distinct().count()
