"""Scores, tokens, URLs and pages on small made-up rows, against plain versions and the tokenizer libraries."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm.bpe_reuse import encode_and_decode
from logflow.llm.html_text import visible_text
from logflow.llm.lm_scoring import score_texts
from logflow.llm.quality_rules import fit_quality
from logflow.llm.token_counts import count_long, token_counts
from logflow.llm.toxicity import _calibrate, fit_toxicity
from logflow.llm.url_filter import host_words, split_name, url_verdicts, word_costs

from .brute_force import words

ODD_TEXTS = [None, "", " \n", "it's <|endoftext|> A", "don 't x<|ENDOFTEXT|>y", "\u3000 a \u0301b  c\x1cd", "Σας.,;", "a.b;c!", "x" * 5000]
DOCS = "doc_id long, text string"


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(2)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_counting(spark, order):
    texts = ["a b a b c", "A b\tc", None, "", "b c d", "a b a b c", "c a b d a b a"] + ["z y", "b a b c z a b a b"]
    tokens = [words(t) + ["</s>"] for t in texts]
    seen = [["</s>"] * 2 + t for t in tokens[:-2]]
    followed = Counter(tuple(t[i - n : i + 1]) for t in seen for i in range(2, len(t)) for n in range(order))
    single = {gram[0]: n for gram, n in followed.items() if len(gram) == 1}
    total, types = sum(single.values()), len(single)

    def probability(before: tuple[str, ...], word: str) -> float:
        if not before:
            return (single.get(word, 0) + 0.5) / (total + 0.5 * (types + 1))
        visits = sum(n for gram, n in followed.items() if gram[:-1] == before)
        shorter = probability(before[1:], word)
        return 0.7 * followed[*before, word] / visits + 0.3 * shorter if visits else shorter

    for before in [("a", "b"), ("</s>", "</s>"), ("b",), ("z", "a"), ()]:
        assert sum(probability(before, word) for word in [*single, "unknown"]) == pytest.approx(1)
    for row in score_texts(docs(spark, texts), F.col("doc_id") < 7, order, backoff=0.3).collect():
        own = ["</s>"] * 2 + tokens[row.doc_id]
        base = sum(math.log10(probability((), word)) for word in own[2:])
        score = sum(math.log10(probability(tuple(own[i - order + 1 : i]), own[i])) for i in range(2, len(own)))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own) - 2, sum(w in single for w in own[2:]), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)
    assert score_texts(docs(spark, ["a"]).where("false"), F.lit(True), order).count() == 0
    assert score_texts(docs(spark, ["a"]), F.lit(None).cast("boolean"), order).first().score == 0


def test_tokens_equal_the_libraries(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for row in encode_and_decode(docs(spark, ODD_TEXTS), "word_bpe_49k.json").collect():
        ids = plain.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for row in token_counts(docs(spark, ODD_TEXTS), "piece_bpe_32k.model").collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(pieces.encode(text)))
    rng = random.Random(1)
    for _ in range(60):
        text = "".join(rng.choices(["ab", "é", " ", "  ", "\n", "the", "日", "𐍈", "x" * 40], k=400))
        assert count_long(pieces, text, chunk=100, overlap=4) == len(pieces.encode(text))


def test_toxicity_tolerates_inserted_characters(spark):
    rng = random.Random(2)
    calm = ["".join(rng.choices(["th", "er", "on", "an", "re", "st"], k=3)) for _ in range(300)]
    # "blorvag" and "snikfud" are made-up insults.
    rows = [
        (i, " ".join(rng.choices(calm, k=40) + (["blorvag", "snikfud"] if i % 4 == 0 else [])), int(i % 4 == 0))
        for i in range(400)
    ]
    labelled = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    model = fit_toxicity(labelled, labelled)
    new = " ".join(rng.choices(calm, k=40))
    texts = [new, f"{new} blorvag Snikfud!", f"{new} b.l.o.r.v.a.g snikxfud blor-vags", None, ""]
    got = {r.doc_id: r.toxicity for r in model.score(docs(spark, texts)).collect()}
    assert got[0] < 0.5 and got[3] < 0.5 and got[4] < 0.5 and got[1] > 0.5 and got[2] > 0.5


def test_toxicity_scores_are_finite_whatever_words_toxic_texts_hold(spark):
    rng = random.Random(5)
    calm = ["".join(rng.choices(["th", "er", "on", "an", "re", "st"], k=3)) for _ in range(300)]
    # "blorvag" is a made-up insult; "u" is too short to compare.
    rows = [(i, " ".join(rng.choices(calm, k=40) + (["u", "blorvag"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    texts = [" ".join(rng.choices(calm, k=40)), "u " + " ".join(rng.choices(calm, k=40)) + " blorvag", "u", None, ""]
    got = {r.doc_id: r.toxicity for r in fit_toxicity(labelled, labelled).score(docs(spark, texts)).collect()}
    assert all(0 <= score <= 1 for score in got.values())
    assert got[0] < 0.5 < got[1] and got[2] < 0.5
    short = spark.createDataFrame([(i, "u" if i % 4 else ". !", int(i % 4 == 0)) for i in range(40)], f"{DOCS}, toxic int")
    assert {round(r.toxicity, 6) for r in fit_toxicity(short, short).score(docs(spark, texts)).collect()} == {0.25}
    assert fit_toxicity(labelled.where("false"), labelled).score(docs(spark, [])).count() == 0


def test_calibration_of_few_texts_that_are_cleanly_apart():
    for apart in (0.1, 1.0, 5.0):
        toxic = np.arange(97) < 11
        slope, offset = _calibrate(np.where(toxic, apart, -apart) + np.linspace(0, 0.05, 97), toxic)
        assert slope * apart + offset > 0.5 > -0.5 > -slope * apart + offset and abs(slope) < 1000


def test_toxic_passages_count_in_long_clean_texts(spark):
    rng = random.Random(4)
    calm = ["".join(rng.choices(["th", "er", "on", "an", "re", "st"], k=3)) for _ in range(300)]
    # "blorvag" and "snikfud" are made-up insults.
    insults = ["blorvag", "snikfud"]
    rows = []
    for i in range(400):
        text = rng.choices(calm, k=rng.choice([30, 300]))
        at = rng.randrange(len(text))
        rows.append((i, " ".join(text[:at] + (insults if i % 4 == 0 else []) + text[at:]), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    model = fit_toxicity(labelled, labelled)
    long = rng.choices(calm, k=4000)
    texts = [" ".join(long)] + [" ".join(long[:at] + insults + long[at:]) for at in (0, 10, 2017, 4000)]
    got = {r.doc_id: r.toxicity for r in model.score(docs(spark, texts)).collect()}
    assert got[0] < 0.5 and all(got[i] > 0.5 for i in range(1, 5)), got


def test_quality_rules_separate_noise(spark):
    rows = [(i, "### " * 20 if i % 3 == 0 else f"plain words of text {i}, and more.", int(i % 3 > 0)) for i in range(90)]
    labelled = spark.createDataFrame(rows, f"{DOCS}, quality int")
    new = docs(spark, ["### " * 30, "some new words, here.", None, ""])
    model = fit_quality(labelled, labelled)
    got = {r.doc_id: r.quality for r in model.score(new).collect()}
    assert got[0] < 0.3 < got[1] and got[2] == got[3]
    # Columns named like the statistics or the score do no harm.
    clashing = new.selectExpr("doc_id", "text", "'x' AS digits", "'y' AS characters", "5 AS quality")
    assert {r.doc_id: (r.quality, r.digits, r.characters) for r in model.score(clashing).collect()} == {i: (q, "x", "y") for i, q in got.items()}
    assert fit_quality(labelled, labelled.where("false")).score(docs(spark, [None])).first().quality == 0.5


def test_urls(spark):
    costs = {"free": 2.0, "bets": 3.0, "be": 1.5, "news": 2.0}
    assert split_name("freebetsnews", costs) == ["free", "bets", "news"]
    assert split_name("freeqqnews", costs) == ["free", "qq", "news"] and split_name("", costs) == []
    costs = spark.createDataFrame(list(costs.items()), "word string, cost double")
    urls = ["http://A.net/x", "https://m.example.net/en/1?q", "x://example.com/de/", "http://w.org/fr/", "http://b.org?x/fr/", None, "no"]
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), costs).collect()}
    assert got == {
        0: ("a.net", "/x", "net/"),
        1: ("m.example.net", "/en/1", "example.net/en/"),
        2: ("example.com", "/de/", "example.com/de/"),
        3: ("w.org", "/fr/", "org/fr/"),
        4: ("b.org", "", None),
        5: ("", "", None),
        6: ("", "", None),
    }


def test_hosts_are_split_into_rare_and_long_words(spark):
    long = "incomprehensibilities"
    texts = docs(spark, ["free news " * 60_000 + f"zyx {long} x1", None, ""])
    hosts = spark.createDataFrame([(h,) for h in (f"{long}free.zyxnews.com", f"free{long}", "a" * 5000, "", "a..free")] * 2, "host string")
    got = {r.host: r.host_words for r in host_words(hosts, word_costs(texts)).collect()}
    assert got == {
        f"{long}free.zyxnews.com": [long, "free", "zyx", "news", "com"],
        f"free{long}": ["free", long],
        "a" * 5000: ["a" * 5000],
        "": [],
        "a..free": ["a", "free"],
    }


def test_urls_without_a_rule_are_judged_by_their_words(spark):
    # Made-up hosts: those of example.com/de/ are blocked, those of org/fr/ allowed.
    urls = [f"http://casinobets.m{i}.example.com/de/win" for i in range(9)] + [f"http://newspaper.m{i}.org/fr/read" for i in range(9)]
    urls += ["http://betscasino.biz/win", "http://papernews.biz/read", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    costs = word_costs(docs(spark, ["casino bets news paper"]))
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(pages, costs).collect()}
    assert len(got) == len(urls) and got[18] == (None, "block") and got[19] == (None, "allow")
    assert url_verdicts(pages.where("false"), costs.where("false")).count() == 0


def test_pages():
    page = "<title>x</title><p>one <b>two</b><p>3 &amp; 4<ul><li>a<li>b</ul><div hidden>no</div><script>'</p>'</script>"
    assert visible_text(page) == "one two\n\n3 & 4\n\n- a\n- b"
    assert visible_text("<table><tr><td>long<td>1<tr><td>b<td>22</table>") == "long  1\nb     22"
    assert visible_text(None) == visible_text("") == visible_text("<p") .replace("<p", "") == ""
    assert visible_text("<div>" * 3000 + "deep").strip() == "deep"


def test_deep_and_broken_pages_keep_their_layout():
    assert visible_text("<b>" * 3000 + "foo<i>bar</i> baz<p>new") == "foobar baz\n\nnew"
    deep = [line for line in visible_text("<ul><li>a" * 2000).split("\n") if line]
    assert len(deep) == 2000 and {line.strip() for line in deep} == {"- a"} and deep[3] == "      - a"
    assert visible_text("<blockquote><table><tr><td>" * 1500 + "x").strip() == "x"
    started = time.monotonic()
    assert visible_text("<b " * 330_000 + "end").endswith("end")
    assert visible_text("<b>a</i>" * 120_000) == "a" * 120_000
    assert visible_text('<b x="<b>y" ' * 80_000 + "end").endswith("end")
    assert time.monotonic() - started < 60


def test_an_open_head_ends_where_the_page_begins():
    assert visible_text("<head><title>T</title>\n<meta charset=x><p>Hello<p>you") == "Hello\n\nyou"
    assert visible_text("<head><style>a{}</style>Hello <b>you</b>") == "Hello you"
    assert visible_text("<html><head><title>T</title></head><body>Hello</body></html>") == "Hello"


def test_only_hiding_attributes_hide():
    for shown in ('title="a hidden gem"', 'class="nav hidden md:flex"', 'aria-hidden="true"', "data-x='display:none'", 'style="color:red"'):
        assert visible_text(f"<div {shown}>text</div>") == "text", shown
    for hiding in ("hidden", 'class=a HIDDEN=""', "style='color:red; Display : none'", 'style="visibility:hidden!important"', "style=display:none"):
        assert visible_text(f"a<div {hiding}>text</div>") == "a", hiding
    assert visible_text('<ol title="start=7" start="3"><li>a</ol>') == "3. a"


def test_code_keeps_its_lines_and_indents():
    code = "<p>a</p><pre><code>\n<b>def</b> f():\n    return  <i>1</i>\n\nf()\n</code></pre><p>b  c</p>"
    assert visible_text(code) == "a\n\ndef f():\n    return  1\n\nf()\n\nb c"
    assert visible_text("<pre>\n  x\n   y<br>z\n</pre>w") == "  x\n   y\nz\n\nw"
