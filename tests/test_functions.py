from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logflow.functions import (
    CsvDialect,
    Quoting,
    csv_line,
    encode_field,
    reformat_log_time,
    register_format_log_time,
    resolve_mobile_number,
)
from logflow.operators.identity import loose_identity, strict_identity
from tests.conftest import runs_python_per_row

TIMES = [
    ("15/Nov/2015:13:05:09 -0200", "2015-11-15 15:05:09"),
    ("15/Nov/2015:00:30:00 +0000", "2015-11-15 00:30:00"),
    ("29/Dec/2015:10:00:00 +0000", "2015-12-29 10:00:00"),
    ("31/Dec/2015:23:30:00 -0200", "2016-01-01 01:30:00"),
    ("01/Jan/2024:02:00:00 +0530", "2023-12-31 20:30:00"),
    ("07/Mar/2016:02:54:59 -0300", "2016-03-07 05:54:59"),
    ("01/Mar/2016:01:00:00 +0530", "2016-02-29 19:30:00"),
    ("01/Jan/1970:00:00:07 +0000", "1970-01-01 00:00:07"),
    ("31/Feb/2015:10:00:00 +0000", None),
    ("30/Feb/2016:10:00:00 -0300", None),
    ("5/Nov/2015:13:05:09 -0200", None),
    ("2016-03-05T10:00:00Z", None),
    ("10/Mar/2016:24:00:00 +0000", None),
    ("10/mar/2016:10:00:00 +0000", None),
    ("10/MAR/2016:10:00:00 +0000", None),
    ("10/Mar/20160:10:00:00 +0000", None),
    ("x", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_log_time_is_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(TIMES, "s string, want string")
        got = df.select("want", reformat_log_time("s").alias("got")).collect()
        assert [r.got for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_log_time_in_a_dst_gap_of_the_session_zone(spark):
    # 2015-10-18 00:30 did not exist in Sao Paulo (clocks jumped to 01:00); the
    # UTC text must still read 00:30.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("18/Oct/2015:00:30:00 +0000",)], "s string")
        assert df.select(reformat_log_time("s")).first()[0] == "2015-10-18 00:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sql_function_matches_column_function(spark):
    name = register_format_log_time(spark, "format_log_time")
    spark.createDataFrame(TIMES, "s string, want string").createOrReplaceTempView("times")
    rows = spark.sql(f"SELECT want, {name}(s) AS got FROM times").collect()
    assert [r.got for r in rows] == [r.want for r in rows]
    assert not runs_python_per_row(spark.sql(f"SELECT {name}(s) FROM times"))


IDENTITY = [
    # msisdn, xcall, verb, loose, strict, number
    ("1", "2", "GET", True, True, "1"),
    ("1", "2", None, True, False, "1"),
    ("1", "-", "GET", True, True, "1"),
    ("1", "-", None, True, False, "1"),
    ("-", "2", "GET", True, True, "2"),
    ("-", "2", None, False, False, "2"),
    ("-", "-", "GET", False, False, "-"),
    ("-", "-", None, False, False, "-"),
    ("-", None, "GET", True, None, None),
    (None, "-", "GET", True, None, None),
    (None, "2", "GET", True, True, None),
    (None, "-", None, True, False, None),
    (" - ", "-", None, True, False, " - "),
    ("", "-", None, True, False, ""),
]


def test_identity_rules_and_number(spark):
    df = spark.createDataFrame(
        IDENTITY, "msisdn string, xcall string, verb string, loose boolean, strict boolean, number string"
    )
    rows = df.select(
        "loose",
        "strict",
        "number",
        loose_identity().alias("l"),
        strict_identity().alias("s"),
        resolve_mobile_number().alias("n"),
    ).collect()
    for r in rows:
        assert r.l == r.loose
        assert r.s == r.strict
        assert r.n == r.number
        if r.s:
            assert r.l


CSV = [
    # input, all, minimal, none, nonnumeric
    ("abc", '"abc"', "abc", "abc", '"abc"'),
    ("a,b", '"a,b"', '"a,b"', "a\\,b", '"a,b"'),
    ('a"b', '"a""b"', '"a""b"', 'a"b', '"a""b"'),
    ("a\\b", '"a\\b"', "a\\b", "a\\b", '"a\\b"'),
    (" p ", '" p "', " p ", " p ", '" p "'),
    ("12", '"12"', "12", "12", "12"),
    ("12\n", '"12\n"', '"12\n"', "12\n", '"12\n"'),
    ("a\rb", '"a\rb"', '"a\rb"', "a\rb", '"a\rb"'),
    ("1.5", '"1.5"', "1.5", "1.5", "1.5"),
    ("1.", '"1."', "1.", "1.", "1."),
    (".5", '".5"', ".5", ".5", '".5"'),
    ("-1", '"-1"', "-1", "-1", '"-1"'),
    ("1.2.3", '"1.2.3"', "1.2.3", "1.2.3", '"1.2.3"'),
    ("1e5", '"1e5"', "1e5", "1e5", '"1e5"'),
    ("१२", '"१२"', "१२", "१२", "१२"),
    ("１２", '"１２"', "１２", "１２", "１２"),
    ("+5500", '"+5500"', "+5500", "+5500", '"+5500"'),
    ("", '""', "", "", ""),
    (None, '""', "", "", ""),
]


@pytest.mark.parametrize("mode,index", [("all", 1), ("minimal", 2), ("none", 3), ("nonnumeric", 4)])
def test_csv_field_modes(spark, mode, index):
    df = spark.createDataFrame(CSV, "v string, a string, m string, n string, nn string")
    dialect = CsvDialect(quoting=Quoting(mode))
    got = [r[0] for r in df.select(encode_field("v", dialect)).collect()]
    assert got == [row[index] for row in CSV]


def test_quote_all_round_trips(spark):
    df = spark.createDataFrame([(row[0],) for row in CSV], "v string")
    for r in df.select("v", encode_field("v").alias("e")).collect():
        inner = r.e[1:-1].replace('""', '"')
        assert r.e.startswith('"') and r.e.endswith('"')
        assert inner == (r.v or "")


def test_minimal_never_leaves_delimiter_or_quote_bare(spark):
    df = spark.createDataFrame([(row[0],) for row in CSV], "v string")
    dialect = CsvDialect(quoting=Quoting.MINIMAL)
    for r in df.select(encode_field("v", dialect).alias("e")).collect():
        if not r.e.startswith('"'):
            assert "," not in r.e and '"' not in r.e


def test_csv_line_keeps_positions_with_nulls_and_types(spark):
    df = spark.createDataFrame([(1, None, "x", 2.5)], "a bigint, b string, c string, d double")
    assert df.select(csv_line(["a", "b", "c", "d"])).first()[0] == '"1","","x","2.5"'
    semi = CsvDialect(delimiter=";", quote="'")
    df2 = spark.createDataFrame([("it's", 'say "hi", ok')], "a string, b string")
    assert df2.select(csv_line(["a", "b"], semi)).first()[0] == "'it''s';'say \"hi\", ok'"


def test_custom_dialect_with_comma_and_double_quote_equals_export(spark):
    df = spark.createDataFrame([(row[0], row[0]) for row in CSV], "a string, b string")
    default = df.select(csv_line(["a", "b"])).collect()
    explicit = df.select(csv_line(["a", "b"], CsvDialect(",", '"', quoting=Quoting.ALL))).collect()
    assert default == explicit


def test_no_python_in_encoding_plans(spark):
    df = spark.createDataFrame([("a",)], "v string").select(
        *[encode_field("v", CsvDialect(quoting=q)) for q in Quoting], reformat_log_time("v")
    )
    assert not runs_python_per_row(df)


def test_other_output_pattern_in_utc_session(spark):
    df = spark.createDataFrame([("15/Nov/2015:13:05:09 -0200",), ("x",)], "s string")
    got = [r[0] for r in df.select(reformat_log_time("s", out_pattern="yyyy/MM/dd HH")).collect()]
    assert got == ["2015/11/15 15", None]


csv_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\\\r\n1.é ;\'')), max_size=10))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(csv_text, csv_text, csv_text), min_size=1, max_size=6))
def test_csv_lines_read_back_exactly(spark, rows):
    import csv
    import io

    df = spark.createDataFrame(rows, "a string, b string, c string")
    for quoting in (Quoting.ALL, Quoting.MINIMAL):
        dialect = CsvDialect(quoting=quoting)
        lines = [r[0] for r in df.select(csv_line(["a", "b", "c"], dialect)).collect()]
        for line, row in zip(lines, rows, strict=True):
            parsed = next(csv.reader(io.StringIO(line, newline=""), delimiter=",", quotechar='"', doublequote=True))
            assert parsed == [v or "" for v in row]


MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def brute_force_utc(text: str) -> str | None:
    """The rule written plainly: two-digit day, English month, four-digit year, 24-hour time, ±hhmm."""
    import datetime as dt
    import re as regex

    m = regex.fullmatch(r"(\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d):(\d\d):(\d\d) ([+-])(\d\d)(\d\d)", text, regex.ASCII)
    if not m or m.group(2) not in MONTH_NAMES:
        return None
    day, _, year, hh, mm, ss, sign, oh, om = m.groups()
    if int(oh) > 18 or int(om) > 59:
        return None
    try:
        local = dt.datetime(int(year), MONTH_NAMES.index(m.group(2)) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    u = local - offset
    # Four-digit year always (strftime's %Y does not pad years below 1000).
    return f"{u.year:04d}-{u.month:02d}-{u.day:02d} {u.hour:02d}:{u.minute:02d}:{u.second:02d}"


log_times = st.builds(
    lambda d, mon, y, h, mi, s, sign, oh, om: f"{d:02d}/{mon}/{y:04d}:{h:02d}:{mi:02d}:{s:02d} {sign}{oh:02d}{om:02d}",
    st.integers(0, 32),
    st.sampled_from(MONTH_NAMES + ["mar", "MAR", "Foo"]),
    # Years whose UTC instant stays within four digits (9999 plus a negative
    # offset would reach year 10000, which the four-digit rule cannot write).
    st.integers(1000, 9998),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from(["+", "-"]),
    st.integers(0, 14),
    st.sampled_from([0, 30, 45]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_times, min_size=1, max_size=20))
def test_log_times_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(reformat_log_time("s")).collect()]
    assert got == [brute_force_utc(t) for t in texts]
