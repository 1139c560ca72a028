"""Links between two tokenizers' tokens, against a plain version that goes token by token."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

from logflow.llm import token_links as links

TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "  the cat  sat\n\n on\tthe mat ", "it's <|endoftext|> and <s> </s>", "a▁b", "日本語 𐍈 é́",
    "x" * 3000, "=-" * 700, "the cat sat on the mat", "\x00 　 ﬁ", "é" * 50 + " 12345678 " * 9,
]


def plain_links(pair, texts):
    """The wanted row of each text."""
    groups = []
    for text in texts:
        a, b = (ids[0] for ids in pair.encode([text or ""]))
        ends, own = [], []
        for ids, size in ((a, pair.first_bytes), (b, pair.second_bytes)):
            at, found = 0, []
            for i in ids:
                at += len(size[i])
                found.append(at)
            ends.append(found)
        low = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own.append([[i for i, e in zip(ids, found) if low < e <= end] for ids, found in zip((a, b), ends)])
            low = end
        groups.append((len(a), len(b), own))
    linked = [Counter((i, j) for first, second in own for i in first for j in second) for _, _, own in groups]
    count = Counter(pair for own in linked for pair in own)
    highest = defaultdict(int)
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    for (n_a, n_b, own), found in zip(groups, linked):
        written = ";".join(",".join(map(str, first)) + "|" + ",".join(map(str, second)) for first, second in own)
        best = sum(n for p, n in found.items() if count[p] == highest[p[0]])
        total = sum(n * count[p] for p, n in found.items())
        yield n_a, n_b, len(own), sum(found.values()), best, total, sha256(written.encode()).hexdigest() if own else ""


def test_links_equal_the_plain_version(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    pair = links.TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    rng = random.Random(1)
    pieces = ["the", " ", "  ", "cat", "é", "日", "\n", "==", "1234", "ing", "\t", "𐍈", "un"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.choice([3, 60, 400]))) for _ in range(60)]
    want = dict(enumerate(plain_links(pair, texts)))
    assert want[7][0] == 0 < want[6][0]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a long").repartition(3)
    # Small blocks and pieces, so that several of each meet.
    monkeypatch.setattr(links, "_BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(links, "BLOCK_RECORDS", 200)
    monkeypatch.setattr(links, "ENTRIES_AT_ONCE", 20)
    got = links.token_links(rows, "byte_bpe_50k.json", "piece_bpe_32k.model")
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
    assert links.token_links(rows.where("false"), "byte_bpe_50k.json", "piece_bpe_32k.model").count() == 0


def test_the_quicker_library_gives_the_same_ids():
    folder = os.environ["TOKENIZER_DIR"]
    pair = links.TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    rng = random.Random(2)
    sounds = ["th", "er", "in", "a", "e", "ll", "'", "é", "ß", "1", "20", ".", ",", "--", " ", " ", "  ", "\n", "\t", "A", "Qu", "$", "ing", "tion"]
    texts = ["".join(rng.choices(sounds, k=40)) for _ in range(3000)] + ["it's 'll<|endoftext|>", "", " ", "x" * 500]
    want = [e.ids for e in pair.first.encode_batch_fast(texts, add_special_tokens=False)]
    assert pair.first_ids(texts) == want
    assert sum(links._PLAIN.fullmatch(t) is not None for t in texts) == len(texts) - 1


def test_repeated_and_missing_ids_count_each(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    got = links.token_links(rows, "byte_bpe_50k.json", "piece_bpe_32k.model").collect()
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in got) == [(0, 2, 2, 6), (1, 2, 2, 6), (1, 2, 2, 6), (2, 0, 0, 0)]
