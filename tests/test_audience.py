"""Reports on clicks, banners, subscribers and addresses, against plain versions over small made-up requests."""

from __future__ import annotations

import os
import random
import shutil
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from logflow.operators import (
    address_request_peaks,
    attribution,
    banner_day_sketches,
    banner_recommendations,
    click_impressions,
    parse_access_lines,
    response_size_percentiles,
    subscriber_reach,
    subscriber_retention,
    weekly_reach,
)
from logflow.plans.daily_totals import read_daily_totals, update_daily_totals
from logflow.streaming import read_click_windows, start_click_windows_stream
from tests.conftest import plan_text, write_lines

START = datetime(2016, 3, 5, 22)


def line(at: datetime | str, url: str, number: str = "1", address: str = "10.0.0.1", size: int = 5) -> str:
    # Made-up request lines.
    time = at if isinstance(at, str) else at.strftime("%d/%b/%Y:%H:%M:%S")
    return f'{address} - - [{time} +0000] "GET {url} HTTP/1.1" 200 {size} "-" "ua" "{number}" "-"'


def parse(spark, lines):
    return parse_access_lines(spark.createDataFrame([(x,) for x in lines], "value string").repartition(3))


@pytest.fixture(scope="module")
def requests():
    """(seconds after START, kind, banner, number), with repeats and ties."""
    rng = random.Random(1)
    rows = [(rng.randrange(0, 200_000, 50), rng.choice(["lg", "lg", "ck"]), rng.choice("ABCDE"), rng.choice("1234")) for _ in range(900)]
    return rows + rows[:60]


def lines_of(requests):
    return [line(START + timedelta(seconds=s), f"/{kind}.php?bannerid={b}", n) for s, kind, b, n in requests]


def test_impressions_behind_clicks(spark, requests):
    want = Counter()
    for s, kind, banner, number in requests:
        if kind == "ck":
            earlier = [t for t, k, b, n in requests if (k, b, n) == ("lg", banner, number) and t <= s]
            want[START + timedelta(seconds=s), number, banner, s - max(earlier) if earlier else None] += 1
    odd = [line("30/Feb/2016:00:00:00", "/ck.php?bannerid=A"), line(START, "/ck.php"), line(START, "/lg.php")]
    got = Counter((r.event_time, r.mobile_number, r.banner_id, r.seconds_to_click) for r in click_impressions(parse(spark, lines_of(requests) + odd)).collect())
    want = Counter({(str(t), *rest): n for (t, *rest), n in want.items()})
    assert got == want + Counter([(None, "1", "A", None), (str(START), "1", None, None)])


def test_recommendations(spark):
    rng = random.Random(2)
    own = {str(n): {f"b{rng.randrange(12)}" for _ in range(rng.choice([1, 2, 5]))} for n in range(60)}
    clicks = [line(START, f"/ck.php?bannerid={b}", n) for n, banners in own.items() for b in banners for _ in range(2)]
    want = set()
    for number, banners in own.items():
        score = Counter()
        for a in banners:
            for other in own.values():
                if a in other:
                    score.update(other - banners)
        best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:3]
        want |= {(number, i, b, n) for i, (b, n) in enumerate(best, 1)}
    got = [tuple(r) for r in banner_recommendations(parse(spark, [*clicks, line(START, "/ck.php")]), k=3).collect()]
    assert set(got) == want and len(got) == len(want)


def test_recommendations_shuffle_only_the_best_banners(spark, monkeypatch):
    rng = random.Random(5)
    own = {str(n): set(rng.sample(range(40), rng.choice([1, 2, 3]))) for n in range(300)}
    rows = parse(spark, [line(START, f"/ck.php?bannerid={b}", n) for n, banners in own.items() for b in banners])
    whole = {tuple(r) for r in banner_recommendations(rows, k=4).collect()}
    monkeypatch.setattr(attribution, "CLICKS_AT_ONCE", 150)
    monkeypatch.setattr(attribution, "PAIRS_AT_ONCE", 300)
    monkeypatch.setattr(attribution, "_NUMBERS_AT_ONCE", 100)
    in_parts = banner_recommendations(rows, k=4)
    assert {tuple(r) for r in in_parts.collect()} == whole and len(whole) == 4 * len(own)
    assert "FlatMapCoGroupsInArrow" in plan_text(in_parts)


def test_reach_from_stored_days(spark, workdir):
    rng = random.Random(3)
    seen = {(b, day, rng.randrange(4000)) for b, n in (("A", 3000), ("B", 20)) for day in (0, 1, 5, 9) for _ in range(n)}
    sketches = banner_day_sketches(parse(spark, [line(START + timedelta(days=d), f"/lg.php?bannerid={b}", str(n)) for b, d, n in seen]))
    sketches.write.parquet(f"{workdir}/days")
    stored = spark.read.parquet(f"{workdir}/days")
    got = {(r.banner_id, r.last_day): r.reach for r in weekly_reach(stored).collect()}
    assert len(got) == 8
    for (banner, last), reach in got.items():
        end = (datetime.fromisoformat(last) - START.replace(hour=0)).days
        exact = len({n for b, d, n in seen if b == banner and end - 6 <= d <= end})
        assert reach == pytest.approx(exact, rel=0.05)
    two = {r.banner_id: r.reach for r in subscriber_reach(stored, "2016-03-06", "2016-03-10").collect()}
    assert two["B"] == pytest.approx(len({n for b, d, n in seen if b == "B" and d in (1, 5)}), rel=0.05)


def test_retention(spark, requests):
    days = {"1": [0, 0, 9], "2": [2, 9, 16], "3": [1], "4": [9]}  # the first day is a Saturday
    rows = parse(spark, [line(START + timedelta(days=d), "/x", n) for n, own in days.items() for d in own] + [line("-", "/x")])
    got = {(str(r.first_week), str(r.active_week)): (r.subscribers, r.share) for r in subscriber_retention(rows).collect()}
    first, second, third, fourth = "2016-02-29", "2016-03-07", "2016-03-14", "2016-03-21"
    assert got == {
        (first, first): (2, 1.0), (first, third): (1, 0.5),
        (second, second): (1, 1.0), (second, third): (1, 1.0), (second, fourth): (1, 1.0), (third, third): (1, 1.0),
    }


def test_peaks_cross_hours_and_midnight(spark):
    rng = random.Random(4)
    times = defaultdict(list)
    for _ in range(600):
        times[rng.choice("ab")].append(7200 + rng.randrange(-200, 200))
    rows = [line(START + timedelta(seconds=t), "/x", address=a) for a, own in times.items() for t in own]
    got = {r.remote_addr: tuple(r)[1:] for r in address_request_peaks(parse(spark, rows)).collect()}
    for address, own in times.items():
        counts = {t: sum(t <= u <= t + 59 for u in own) for t in own}
        peak = max(counts.values())
        start = min(t for t, n in counts.items() if n == peak)
        assert got[address] == (len(own), peak, str(START + timedelta(seconds=start)))


def test_percentiles(spark):
    sizes = [int(random.Random(i).expovariate(0.0001)) for i in range(20_000)]
    rows = spark.createDataFrame([("h", str(s)) for s in sizes] + [("h", "-"), ("i", "-"), ("j", "7")], "host string, bytes_sent string")
    got = {r.host: tuple(r)[1:] for r in response_size_percentiles(rows).collect()}
    assert set(got) == {"h", "j"} and got["j"] == (1, 7, 7, 7) and got["h"][0] == len(sizes)
    for value, p in zip(got["h"][1:], (0.5, 0.9, 0.99)):
        assert value in sizes
        assert sum(s < value for s in sizes) / len(sizes) <= p + 0.005 and sum(s <= value for s in sizes) / len(sizes) >= p - 0.005


def test_daily_totals_rewrite_only_touched_days(spark, workdir):
    day = timedelta(days=1)
    one = write_lines(f"{workdir}/in/log+1", [line(START, "/ck.php"), line(START, "/x", "2"), line(START + day, "/x"), line("?", "/x"), "no log line"])
    two = write_lines(f"{workdir}/in/log 2", [line(START, "/x", "2"), line(START, "/x", "3"), line(START, "/x", "-")])
    store = f"{workdir}/store"
    assert update_daily_totals(spark, one, store) == 1 and update_daily_totals(spark, [one], store) == 0
    before = {tuple(r) for r in read_daily_totals(spark, store).collect()}
    assert before == {("2016-03-05", 2, 1, 2), ("2016-03-06", 1, 0, 1), (None, 1, 0, 1)}
    assert update_daily_totals(spark, f"{workdir}/in/*", store) == 1
    want = {("2016-03-05", 5, 1, 3), ("2016-03-06", 1, 0, 1), (None, 1, 0, 1)}
    assert {tuple(r) for r in read_daily_totals(spark, store).collect()} == want
    assert [r.day for r in spark.read.parquet(f"{store}/totals/batch=2").collect()] == ["2016-03-05"]
    # A batch that was stopped before its end doesn't count and is written anew.
    shutil.move(f"{store}/commits/batch=2", f"{workdir}/away")
    assert {tuple(r) for r in read_daily_totals(spark, store).collect()} == before
    assert update_daily_totals(spark, [one, two], store) == 1
    assert {tuple(r) for r in read_daily_totals(spark, store).collect()} == want


@pytest.mark.parametrize("files_at_once", [1, 3])
def test_windows_close_and_late_clicks_are_reported(spark, workdir, files_at_once):
    hour = timedelta(hours=1)
    files = [
        [START, START, START + 3 * hour],  # its own latest click makes none of its clicks late
        [START, START + hour],
        [START + 3 * hour, START + 9 * hour],
        [START + 3 * hour],
    ]
    watch = f"{workdir}/watch-{files_at_once}"
    for n, own in enumerate(files):
        path = write_lines(f"{watch}/log-{9 - n}", [line(t, "/ck.php") for t in own] + [line("?", "/ck.php"), line(START, "/x")])
        os.utime(path, (1_500_000_000 + n,) * 2)
        if n in (1, 3):  # the job is stopped between the two halves
            out = f"{workdir}/out-{files_at_once}"
            q = start_click_windows_stream(spark, f"{watch}/*", out, f"{out}-progress", trigger={"availableNow": True}, max_files_per_trigger=files_at_once)
            q.awaitTermination()
    at = [str(START + n * hour) for n in range(10)]
    assert {tuple(r) for r in read_click_windows(spark, out, with_open=True).collect()} == {(at[0], 2, 1), (at[1], 1, 0), (at[3], 2, 1), (at[9], 1, 0)}
    assert {r.window_start for r in read_click_windows(spark, out).collect()} == {at[0], at[1], at[3]}
