"""Click probabilities: outcomes against a brute-force search, and what may be learned from."""

from __future__ import annotations

import datetime as dt
import math
import random

from logflow.operators.parsing import parse_access_lines
from logflow.operators.prediction import click_predictions

START = dt.datetime(2016, 3, 1)
SPLIT = dt.date(2016, 3, 6)


def line(time: dt.datetime, page: str, banner: str | None, number: str) -> str:
    # Made-up request lines; only time, target and number matter here.
    target = f"/{page}.php" + (f"?bannerid={banner}" if banner else "")
    return f'10.0.0.1 - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {target} HTTP/1.1" 200 5 "-" "ua" "{number}" "-"'


def predictions(spark, events) -> dict[int, tuple[bool, float]]:
    lines = spark.createDataFrame([(i, line(*event)) for i, event in enumerate(events)], "line_no long, value string")
    rows = click_predictions(parse_access_lines(lines, keep=["line_no"]), SPLIT, ["line_no"]).collect()
    found = {r.line_no: (r.clicked, r.click_probability) for r in rows}
    assert len(found) == len(rows)
    return found


def expected_clicks(events) -> dict[int, bool]:
    clicks = [(n, b, t) for t, page, b, n in events if page == "ck" and b]
    return {
        i: any((n, b) == (number, banner) and 0 <= (t - time).total_seconds() <= 86_400 for n, b, t in clicks)
        for i, (time, page, banner, number) in enumerate(events)
        if page == "lg" and time.date() >= SPLIT
    }


def log_loss(rows) -> float:
    return -sum(math.log(p if clicked else 1 - p) for clicked, p in rows) / len(rows)


def test_a_subscriber_who_clicks_is_told_apart(spark):
    rng = random.Random(5)
    events = []
    for _ in range(3000):
        time = START + dt.timedelta(seconds=rng.randrange(8 * 86_400))
        number, banner = rng.choice("123456789"), rng.choice(["7", "8", "9", None])
        events.append((time, "lg", banner, number))
        if rng.random() < (0.3 if number == "1" else 0.002):
            events.append((time + dt.timedelta(seconds=rng.choice([0, 5, 86_400, 86_401])), "ck", banner, number))
    found = predictions(spark, events)
    assert {i: clicked for i, (clicked, _) in found.items()} == expected_clicks(events)
    assert all(0 < p < 1 for _, p in found.values())

    split = dt.datetime.combine(SPLIT, dt.time())
    earlier = [event for event in events if event[0] < split]
    clicks = [(n, b, t) for t, page, b, n in earlier if page == "ck" and b]
    labels = [
        any((n, b) == (number, banner) and 0 <= (t - time).total_seconds() <= 86_400 for n, b, t in clicks)
        for time, page, banner, number in earlier
        if page == "lg"
    ]
    share = sum(labels) / len(labels)
    assert log_loss(found.values()) < 0.9 * log_loss([(clicked, share) for clicked, _ in found.values()])

    # Later lines change no probability of the lines before them.
    alone = predictions(spark, earlier + [(split, "lg", "7", "1")])
    together = predictions(spark, events + [(split, "lg", "7", "1")])
    assert math.isclose(alone[len(earlier)][1], together[len(events)][1], rel_tol=1e-6)


def test_nothing_to_learn_from(spark):
    later = dt.datetime(2016, 3, 7)
    events = [(later, "lg", "7", "1"), (later, "lg", "7", "1"), (later, "ck", "7", "1"), (later, "lg", None, "1")]
    assert predictions(spark, events) == {0: (True, 0.5), 1: (True, 0.5), 3: (False, 0.5)}
    assert predictions(spark, [(START, "lg", "7", "1"), *events])[4] == (False, 0.25)
    assert predictions(spark, [(START, "lg", "7", "1")]) == {}
