"""Languages by words and spelling variants, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from logflow.llm import spelling
from logflow.llm.language_id import fit_languages
from logflow.llm.spelling import document_words, near_words, spelling_variants

DOCS = "doc_id long, text string, lang string"


def test_languages_by_words_and_by_parts_of_unseen_words(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "ko", "tik", "sa"], "bb": ["ble", "bru", "dor", "gle"]}
    words = {lang: ["".join(rng.choices(own, k=3)) for _ in range(30)] for lang, own in parts.items()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = fit_languages(spark.createDataFrame([*rows, (None, None, "aa"), (61, "kako", None), (62, None, "cc")], DOCS))
    assert model.languages == ["aa", "bb"]
    texts = [
        words["aa"][0].upper() + "!", "x. " + " ".join(words["bb"][:5]), "tikkotikkatiksa", "doblegledorbru gledorble", "日本",
        None, "", "12 ² _ -", " ".join(words["aa"][:9] + words["bb"][:2]), "a" * 100_000,
    ]
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' AS lang_pred", "7 AS n")
    got = {r.doc_id: r for r in model.predict(new).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["aa", "bb", "aa", "bb", "aa", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 and r.n == 7 for r in got.values()) and got[5].score == 0 and got[4].score == 0.5
    nothing = fit_languages(spark.createDataFrame(rows, DOCS).where("false")).predict(new)
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}
    assert model.predict(new.where("false")).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: Counter, least: int, ratio: int):
    known = {w: n for w, n in counts.items() if n >= least}
    near = {w: [v for v in known if v != w and one_edit_apart(v, w)] for w in known}
    best = {w: min(own, key=lambda v: (-known[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if known[v] >= ratio * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcÀ÷é", k=rng.choice([3, 4, 5]))) for _ in range(250)} | {"z" * 3000, "z" * 2999, "y"}
    counts = Counter({w: rng.choice([1, 2, 3, 11, 60, 300, 1600]) for w in words})
    rows = spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)], "word string, n long").repartition(3)
    want = plain_variants(Counter({w: n for w, n in counts.items() if len(w) >= 3}), 2, 5)
    assert any(root not in (form, word) for word, form, root, *_ in want)
    got = [tuple(r) for r in spelling_variants(rows, shortest=3, least=2).collect()]
    assert set(got) == want and len(got) == len(want)
    # A vocabulary too large for one set of filters takes several passes.
    monkeypatch.setattr(spelling, "MAX_BYTES", 160)
    got = [tuple(r) for r in spelling_variants(rows, shortest=3, least=2).collect()]
    assert set(got) == want and len(got) == len(want)
    assert spelling_variants(rows.where("false")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Éa-ÀB'c 7xĀy÷"), (None, "q"), (2, None), (3, ""), (4, "..")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in document_words(docs).collect()) == [(0, "q"), (1, "c"), (1, "x"), (1, "y÷"), (1, "Àb"), (1, "Éa")]
    pairs = near_words(spark.createDataFrame([("aab", 2), ("ab", 3), ("b", 1)], "word string, n long")).collect()
    assert sorted(tuple(r) for r in pairs) == [("aab", 2, "ab", 3), ("ab", 3, "b", 1)]
