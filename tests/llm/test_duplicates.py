"""Exact and near duplicates, benchmark items and connected components against plain versions."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from logflow.llm.decontaminate import contained_items
from logflow.llm.exact_dedup import exact_duplicates
from logflow.llm.near_dedup import near_duplicates

from .brute_force import shingles, smallest_reachable

# Made-up words; copies change a few of them.
WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, name long, hash string, kept string"


def texts(seed: int = 3) -> dict[int, str | None]:
    rng = random.Random(seed)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "é ü", 6: "x" * 30_000}
    for base in range(12):
        own = rng.choices(WORDS, k=rng.choice([6, 40, 120, 700]))
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(own)
            for _ in range(copy * len(own) // 90):
                changed[rng.randrange(len(own))] = rng.choice(WORDS)
            out[len(out)] = " ".join(changed)
    return out


def table(spark, rows: dict[int, str | None]):
    return spark.createDataFrame([(i, t, 1, "h", "k") for i, t in rows.items()], DOCS).repartition(3)


def test_near_duplicates_equal_all_pairs(spark):
    rows = texts()
    sets = {i: shingles(t) for i, t in rows.items()}

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    root = smallest_reachable(list(rows), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in rows}
    assert len(set(root.values())) < len(rows)


def test_near_duplicates_in_a_crowd_of_texts_too_different_for_a_link(spark):
    rng = random.Random(7)
    base = rng.choices(WORDS, k=60)
    rows = {}
    for i in range(120):  # every text keeps most of the same one, but few pairs keep enough in common
        own = list(base)
        for at in rng.sample(range(60), rng.choice([1, 2, 3, 4])):
            own[at] = f"new{rng.randrange(4)}"
        rows[i] = " ".join(own)
    sets = {i: shingles(t) for i, t in rows.items()}
    root = smallest_reachable(list(rows), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows)).collect()}
    assert got == root and len(set(root.values())) > 5


def test_near_duplicates_of_repeated_missing_and_no_rows(spark):
    long = " ".join(WORDS[:50])
    rows = [(1, long), (1, long), (2, long + " end"), (None, long), (3, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
    ]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_exact_duplicates_equal_grouping_by_text(spark):
    long = "ab cd\n" * 40
    rows = {1: long, 2: long.replace("\n", " \t"), 3: long + "x", 4: None, 5: "", 6: " ", 7: "a", 8: "A", 9: long, 10: "x" + long}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows.items()}
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(table(spark, rows), block_chars=16).collect()}
    for i, text in plain.items():
        group = [j for j in plain if plain[j] == text]
        assert got[i] == (min(group), len(group), i == min(group), sha256(text.encode()).hexdigest())


def test_exactly_one_of_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a  b"), (None, "c")], "doc_id long, text string")
    got = exact_duplicates(rows).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact_duplicates(rows.where("false")).count() == 0


def test_items_inside_long_documents(spark):
    rng = random.Random(5)
    items = {i: " ".join(rng.choices(WORDS, k=k)) for i, k in enumerate([3, 12, 30, 90, 200])} | {5: None, 6: ""}
    filler = lambda n: " ".join(rng.choices(WORDS, k=n))
    docs = {i: f"{filler(3000)} {items[i % 5]} {filler(50)}" for i in range(10)}
    docs |= {10: items[3][: len(items[3]) // 2], 11: None, 12: items[0], 13: " ".join(items[2].split()[:27]).upper()}
    want = set()
    for d, text in docs.items():
        for i, item in items.items():
            own = shingles(item)
            if own and len(own & shingles(text)) >= 0.75 * len(own):
                want.add((d, i))
    item_rows = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = contained_items(table(spark, docs), item_rows).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert {(12, 0), (13, 2), (4, 4)} <= want
    assert contained_items(table(spark, docs), item_rows.where("false")).count() == 0


def test_items_are_found_whichever_of_their_shingles_a_document_lacks(spark):
    rng = random.Random(6)
    item = rng.choices(WORDS, k=600)
    runs = [(i, " ".join(item[i : i + 5])) for i in range(596)]
    smallest = spark.createDataFrame(runs, "i int, run string").selectExpr("i", "xxhash64(run) AS h").orderBy("h").limit(40).collect()
    for row in smallest:
        item[row.i + 2] = "changed"
    changed = " ".join(item)
    for i, run in runs[::5]:
        item[i : i + 5] = run.split()
    items = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = contained_items(spark.createDataFrame([(1, changed)], "doc_id long, text string"), items, 0.6).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 0)] and got[0].containment < 0.75
