"""Subscriber identities and frequent paths against plain versions, on made-up requests."""

from __future__ import annotations

import random
from itertools import product

from logflow.operators import frequent_request_paths, subscriber_identities
from logflow.operators.components import components

COLUMNS = "date_time string, verb string, url string, msisdn string, xcall string"


def test_numbers_of_one_subscriber(spark):
    pairs = [("1", "2"), ("3", "2"), ("3", "04"), ("5", "-"), (None, "6"), ("+1", "7"), ("7", "7"), ("١", "8"), ("", " 1")]
    pairs += [(str(i), str(i + 1)) for i in range(100, 140)] * 2
    rows = [(None, None, None, *pair) for pair in pairs]
    got = {r.mobile_number: r.subscriber_id for r in subscriber_identities(spark.createDataFrame(rows, COLUMNS)).collect()}
    chain = {str(i): "100" for i in range(100, 141)}
    assert got == {"1": "04", "2": "04", "3": "04", "04": "04", "5": "5", "6": "6", "7": "7", "8": "8"} | chain
    assert subscriber_identities(spark.createDataFrame([], COLUMNS)).count() == 0


def follows(visit: list[tuple[int, str | None]], path: tuple[str, ...]) -> bool:
    last = -1
    for page in path:
        later = [second for second, other in visit if other == page and second > last]
        if not later:
            return False
        last = min(later)
    return True


def test_frequent_paths_equal_trying_all(spark):
    rng = random.Random(3)
    visits = [[(rng.randrange(6), rng.choice(["/a", "/b", "/c", None])) for _ in range(rng.randint(1, 12))] for _ in range(40)]
    visits.append([(second, "/a") for second in range(6)])
    rows = [
        (f"05/Mar/2016:23:59:{57 + s} +0000" if s < 3 else f"06/Mar/2016:00:00:{s:02d} +0000", "GET", p and f"{p}?x={k}", str(n), "-")
        for n, visit in enumerate(visits)
        for k, (s, p) in enumerate(visit)
    ]
    rows = rows + rows[:20] + [("30/Feb/2016:00:00:00 +0000", "GET", "/a", "99", "-")]
    expected = {}
    for size in range(1, 7):
        for path in product(["/a", "/b", "/c"], repeat=size):
            n = sum(follows(visit, path) for visit in visits)
            if n * 10 >= len(visits):
                expected[path] = (n, n / len(visits))
    got = frequent_request_paths(spark.createDataFrame(rows, COLUMNS), "0.1").collect()
    assert {tuple(r.pages): (r.visits, r.share) for r in got} == expected and len(got) == len(expected)
    assert max(map(len, expected)) > 2
    assert frequent_request_paths(spark.createDataFrame([], COLUMNS)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(21, 51)} | {i: 100 for i in range(101, 140)} | {3: 2}
