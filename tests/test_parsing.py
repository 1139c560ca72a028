from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logflow.operators.parsing import (
    ACCESS_LINE_GROUPS,
    ACCESS_LINE_PATTERN,
    PARSED_COLUMNS,
    REQUEST_PATTERN,
    parse_access_lines,
    unparsed_lines,
)
from tests.conftest import GOLDEN_LOG, plan_text, runs_python_per_row

LINE = re.compile(ACCESS_LINE_PATTERN, re.ASCII)
REQUEST = re.compile(REQUEST_PATTERN, re.ASCII)


def brute_force_parse(line: str):
    """The parse rule written plainly with Python's re, one line at a time."""
    m = LINE.fullmatch(line)
    if m is None or "\n" in line:
        return None
    g = dict(zip(ACCESS_LINE_GROUPS, m.groups(), strict=True))
    r = REQUEST.fullmatch(g["request"])
    verb, url = (r.group(1), r.group(2)) if r else (None, None)
    return (g["remote_addr"], g["date_time"], verb, url, g["response_code"], g["bytes_sent"],
            g["referer"], g["user_agent"], g["msisdn"], g["xcall"])


def spark_parse(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [tuple(r) for r in parse_access_lines(df).collect()]


def test_golden_lines(spark):
    rows = spark_parse(spark, GOLDEN_LOG)
    assert len(rows) == 7
    assert rows[0] == (
        "192.0.2.1", "15/Nov/2015:13:05:09 -0200", "GET", "/ads/ck.php?b=1", "302", "0", "-",
        "Mozilla/5.0 (KHTML, like Gecko)", "005500000001", "009900000001",
    )
    # A raw quote inside the user agent stays in it.
    assert rows[1][7] == 'Tab 7" Browser'
    # A request of '-' keeps its row with null verb and url.
    assert rows[3][2:4] == (None, None)
    assert rows == [brute_force_parse(v) for v in GOLDEN_LOG[:7]]


# Made-up lines with the awkward shapes real access logs carry.
ODD_LINES = [
    "",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET / HTTP/1.1\" 200 5 \"-\" \"ua\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"get /x HTTP/1.1\" 200 5 \"-\" \"ua\" \"1\" \"-\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /x\" 400 5 \"-\" \"ua\" \"1\" \"-\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"\\x16\\x03\\x01\" 400 0 \"-\" \"-\" \"-\" \"-\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /a\u0001b HTTP/1.1\" 200 5 \"-\" \"u\u0001a\" \"1\" \"-\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /é HTTP/2.0\" 200 5 \"r\" \"a\rb c\u0085\" \" 55 \" \"\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /x HTTP/1.1\" 2000 5 \"-\" \"ua\" \"1\" \"-\"",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /x HTTP/1.1\" 200 5 \"-\" \"ua\" \"1\" \"-\" trailing",
    "10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] \"GET /x HTTP/1.1\" 200 5 \"-\" \"a\"b\"c\" \"1\" \"-\"",
    "10.0.0.1 - - [5/Mar/2016:10:00:00 -0300] \"POST /ck.php?x=\"\"y HTTP/1.1\" 302 5 \"-\" \"ua\" \"１２\" \"+55\"",
]


def test_odd_lines_match_brute_force(spark):
    want = [p for p in (brute_force_parse(v) for v in ODD_LINES) if p is not None]
    assert spark_parse(spark, ODD_LINES) == want


def test_separator_character_in_line_uses_exact_path(spark):
    line = ODD_LINES[5]
    assert spark_parse(spark, [line]) == [brute_force_parse(line)]
    assert spark_parse(spark, [line])[0][7] == "u\u0001a"


def test_unparsed_and_parsed_account_for_every_line(spark):
    lines = GOLDEN_LOG + ODD_LINES + [None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert parse_access_lines(df).count() + unparsed_lines(df).count() == len(lines)


fields = st.text(alphabet=st.sampled_from(list('ab -"[]\\/:1\u0001é\r')), max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(fields, fields, fields, st.sampled_from(["GET /x HTTP/1.1", "-", "GET", "HEAD a b"])), max_size=8))
def test_random_lines_match_brute_force(spark, parts):
    lines = [f'{a} - - [{b}] "{req}" 200 1 "-" "{c}" "{a}" "{b}"' for a, b, c, req in parts]
    want = [p for p in (brute_force_parse(v) for v in lines) if p is not None]
    assert sorted(spark_parse(spark, lines), key=repr) == sorted(want, key=repr)


def test_filters_on_parsed_fields_do_not_rerun_the_line_pattern(spark):
    df = spark.createDataFrame([(GOLDEN_LOG[0],)], "value string")
    parsed = parse_access_lines(df).where("msisdn <> '-' AND url LIKE '%ck.php%'")
    plan = plan_text(parsed)
    # The line pattern appears in the keep-filter, the split and its exact
    # fallback; the identity test must not add copies of it.
    filters = [line for line in plan.splitlines() if line.startswith("Condition") and "regexp_replace" in line]
    assert filters == []
    assert not runs_python_per_row(parsed)
    assert tuple(parsed.columns) == PARSED_COLUMNS


def test_custom_layout_without_subscriber_fields(spark):
    from logflow.operators.parsing import LineLayout

    combined = LineLayout(
        line_pattern=r'^(\S+) \S+ \S+ \[([^\]]+)\] "([^"]*)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"$',
        groups=("remote_addr", "date_time", "request", "response_code", "bytes_sent", "referer", "user_agent"),
    )
    lines = [
        '10.0.0.1 - - [05/Mar/2016:10:00:00 -0300] "GET /a HTTP/1.1" 200 5 "-" "ua"',
        '10.0.0.2 - - [05/Mar/2016:10:00:01 -0300] "-" 400 0 "-" "ua"',
        GOLDEN_LOG[0],
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = parse_access_lines(df, layout=combined)
    assert tuple(parsed.columns) == combined.columns
    assert [tuple(r) for r in parsed.collect()] == [
        ("10.0.0.1", "05/Mar/2016:10:00:00 -0300", "GET", "/a", "200", "5", "-", "ua"),
        ("10.0.0.2", "05/Mar/2016:10:00:01 -0300", None, None, "400", "0", "-", "ua"),
    ]


def test_kept_columns_ride_along(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(GOLDEN_LOG)], "n long, value string")
    parsed = parse_access_lines(df, keep=["n"])
    assert parsed.columns[0] == "n"
    assert [r.n for r in parsed.collect()] == list(range(7))


def test_kept_columns_may_not_clash_with_work_columns(spark):
    df = spark.createDataFrame([(1, GOLDEN_LOG[0])], "_g long, value string")
    with pytest.raises(ValueError):
        parse_access_lines(df, keep=["_g"])


def test_export_plan_runs_the_line_pattern_once(spark, workdir):
    from logflow.plans.export import interaction_lines
    from logflow.sources import read_log_lines
    from tests.conftest import write_lines

    path = write_lines(f"{workdir}/access.log-1", GOLDEN_LOG)
    plan = plan_text(interaction_lines(parse_access_lines(read_log_lines(spark, path))), "simple")
    # One replace over the raw line; the exact per-group path only runs for
    # lines holding the separator, inside a CASE branch.
    assert plan.count("regexp_replace(value") == 1
    assert "RLIKE(value" not in plan


def test_lines_that_are_not_utf8_are_dropped_or_parsed(spark, workdir):
    # Made-up lines; the second one has the layout and a broken character in its user agent.
    with open(f"{workdir}/log", "wb") as f:
        f.write(b"\x16\x03\xff\xfe garbage\n" + GOLDEN_LOG[2].replace("curl", "cu?l").encode().replace(b"?", b"\xe9", 2) + b"\n")
    rows = parse_access_lines(spark.read.text(f"{workdir}/log")).collect()
    assert [r.response_code for r in rows] == ["302"]
