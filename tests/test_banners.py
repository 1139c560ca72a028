"""Banner and session reports, and reading several days and hosts together."""

from __future__ import annotations

import datetime as dt

import pytest

from logflow.operators import banner_click_report, banner_click_through, parse_access_lines, subscriber_sessions
from logflow.sources import read_archive_range, read_lines_with_position
from tests.conftest import write_lines


def line(time: str, url: str, number: str = "1") -> str:
    # Made-up request lines; only time, target and number matter here.
    return f'10.0.0.1 - - [{time} +0000] "GET {url} HTTP/1.1" 200 5 "-" "ua" "{number}" "-"'


@pytest.fixture
def parsed(spark):
    lines = [
        line("05/Mar/2016:10:00:00", "/lg.php?bannerid=7&zoneid=2", "-"),
        line("05/Mar/2016:10:00:00", "/lg.php?xbannerid=8&bannerid=7"),
        line("05/Mar/2016:10:00:05", "/ck.php?oaparams=2__bannerid=7__zoneid=2__cb=1"),
        line("05/Mar/2016:10:30:05", "/ck.php?oaparams=2__bannerid=7__zoneid=2__cb=1"),
        line("05/Mar/2016:11:00:06", "/ck.php?bannerid=&zoneid=3", "2"),
        line("30/Feb/2016:11:00:06", "/ck.php", "2"),
        line("05/Mar/2016:23:50:00", "/x"),
        line("06/Mar/2016:00:10:00", "/x"),
        line("06/Mar/2016:00:40:01", "/x"),
    ]
    return parse_access_lines(spark.createDataFrame([(x,) for x in lines], "value string"))


def test_clicks_per_banner(parsed):
    assert {tuple(r) for r in banner_click_report(parsed).collect()} == {
        ("7", "2", "2016-03-05", 2, 1),
        (None, "3", "2016-03-05", 1, 1),
        (None, None, None, 1, 1),
    }


def test_click_through(parsed):
    assert {tuple(r) for r in banner_click_through(parsed).collect()} == {
        ("7", "2016-03-05", 2, 2, 1.0),
        (None, "2016-03-05", 0, 1, None),
        (None, None, 0, 1, None),
    }


def test_sessions_run_over_midnight(parsed):
    assert {tuple(r) for r in subscriber_sessions(parsed).collect()} == {
        ("1", "2016-03-05 10:00:00", "2016-03-05 10:30:05", 3, 2),
        ("1", "2016-03-05 23:50:00", "2016-03-06 00:10:00", 2, 0),
        ("1", "2016-03-06 00:40:01", "2016-03-06 00:40:01", 1, 0),
        ("2", "2016-03-05 11:00:06", "2016-03-05 11:00:06", 1, 1),
    }


def test_several_days_and_hosts(spark, workdir):
    for day, host in (("05", "a"), ("05", "a1"), ("06", "b"), ("07", "a")):
        write_lines(f"{workdir}/2016/03/{day}/access/{host}/access.log", [f"{day} {host}", ""])
    days = [dt.date(2016, 3, 5), "2016-03-06", "2016-03-06", "2016-03-09"]
    got = {tuple(r) for r in read_archive_range(spark, workdir, days, ["a", "b", "a"]).collect()}
    five, six = dt.date(2016, 3, 5), dt.date(2016, 3, 6)
    assert got == {(five, "a", "05 a"), (five, "a", ""), (six, "b", "06 b"), (six, "b", "")}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive_range(spark, workdir, ["2016-03-09"], ["a"])


def test_paths_with_blanks_are_decoded(spark, workdir):
    write_lines(f"{workdir}/my logs/a+b 1.log", ["x"])
    got = read_lines_with_position(spark, f"{workdir}/my logs/*", root=f"{workdir}/my logs").collect()
    assert [tuple(r) for r in got] == [("a+b 1.log", 1, "x")]
