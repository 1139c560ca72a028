"""Groups of spelling variants: rare words led to the frequent word that is one edit away.

Two words are near if one inserted, deleted or replaced character turns one
into the other. For each word the job generates what a deletion or a
replacement can make of it and probes a Bloom filter of all words of that
length. Only what the filter lets through is shuffled, to an exact join with
the vocabulary that removes the false positives. Insertions are the other
words' deletions.

The filters are blocked: a word sets a few bits within one 64-bit word. They
are built by a distributed aggregation and sent to all tasks. Their size is
bounded; a vocabulary too large for one set of filters is probed in several
passes, each for its own share of the hash values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import LOWER, UPPER, stored
from .hashing import U64, mix

LETTERS = r"A-Za-zÀ-ÿ"
#: At least so many bits for each word of a length, and at most so many bytes of filters in one pass.
BITS_PER_WORD, MAX_BYTES = 16, 64 << 20
_PROBES_AT_ONCE = 2_000_000
_BASE = U64(0x9E3779B97F4A7C15)


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased. Null texts have none."""
    lowered = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.split(lowered, f"[^{LETTERS}]+")).alias("word")).where("word <> ''")


def _positions(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of the same length together: their places, and their code points as a matrix."""
    lengths = np.array([len(w) for w in words.to_pylist()])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        joined = "".join(words.take(pa.array(at)).to_pylist())
        yield at, np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(at), length).astype(U64)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[U64(1)], np.full(n, _BASE)]))


def _places(sums: np.ndarray, length: int, sizes: dict[int, int], passes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the sums that stand for words of one length: their pass, their filter word and the four bits they set there."""
    hashes = mix(sums + U64(length))
    bits = U64(0)
    for shift in (0, 6, 12, 18):
        bits = bits | U64(1) << (hashes >> U64(shift) & U64(63))
    upper = hashes >> U64(24)
    return upper % U64(passes), upper // U64(passes) % U64(sizes[length]), bits


def _filters(words: DataFrame, sizes: dict[int, int], passes: int) -> DataFrame:
    """The filters' non-empty words: ``pass``, ``length``, ``at``, ``bits``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _positions(batch["word"]):
                length = points.shape[1]
                turn, at, bits = _places(points @ _powers(length - 1), length, sizes, passes)
                columns = [turn.astype(np.int32), np.full(len(at), length, np.int32), at.view(np.int64), bits.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pass", "length", "at", "bits"])

    placed = words.select("word").mapInArrow(place, "pass int, length int, at long, bits long")
    return placed.groupBy("pass", "length", "at").agg(F.bit_or("bits").alias("bits"))


def _prober(filters: dict[int, np.ndarray], sizes: dict[int, int], passes: int, turn: int, alphabet: np.ndarray):
    """Turns words into those of their edits that the filters of one pass let through."""

    def edits(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """The hash sums of all deletions, then of all replacements by a larger character, with how to make them."""
        n, length = points.shape
        powers = _powers(length)
        terms = points * powers[:length]
        before = np.concatenate([np.zeros((n, 1), U64), np.cumsum(terms, axis=1, dtype=U64)], axis=1)
        shifted = points[:, 1:] * powers[: length - 1]
        after = np.concatenate([np.cumsum(shifted[:, ::-1], axis=1, dtype=U64)[:, ::-1], np.zeros((n, 1), U64)], axis=1)
        if length - 1 in sizes:
            yield before[:, :-1] + after, np.zeros(length, U64), length - 1
        for char in alphabet:
            yield before[:, -1:] + (char - points) * powers[:length], np.full(length, char), length

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, points in _positions(batch["word"]):
                length = points.shape[1]
                step = max(1, _PROBES_AT_ONCE // length)
                for low in range(0, len(places), step):
                    part, sources, made = points[low : low + step], [], []
                    for sums, chars, new_length in edits(part):
                        own, at, bits = _places(sums, new_length, sizes, passes)
                        hit = (own == U64(turn)) & (filters[new_length][at.astype(np.int64)] & bits == bits)
                        if new_length == length:  # each pair once, from the side with the smaller character
                            hit &= part < chars
                        for row, position in np.argwhere(hit):
                            word = part[row].astype(np.uint32)
                            if new_length < length:
                                word = np.delete(word, position)
                            else:
                                word = word.copy()
                                word[position] = chars[position]
                            sources.append(places[low + row])
                            made.append(word.tobytes().decode("utf-32-le"))
                    if made:
                        yield pa.RecordBatch.from_arrays(
                            [batch["word"].take(pa.array(sources)), batch["n"].take(pa.array(sources)), pa.array(made)],
                            ["word", "n", "other"],
                        )

    return probe


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of distinct words that are one edit apart, once: ``word``, ``n``, ``other``, ``other_n``.

    Takes distinct, non-empty words with their counts: ``word``, ``n``. Is
    planned in full at once but for the filters, which this call builds.
    """
    by_length = counts.groupBy(F.length("word").alias("length")).count().collect()
    per_pass = MAX_BYTES * 8 // BITS_PER_WORD
    passes = max(1, math.ceil(sum(r["count"] for r in by_length) / per_pass))
    sizes = {r.length: r["count"] * BITS_PER_WORD // 64 // passes + 1 for r in by_length}
    used = counts.select(F.explode(F.array_distinct(F.split("word", ""))).alias("char")).distinct().collect()
    alphabet = np.array(sorted(ord(r.char) for r in used if r.char), U64)
    bits = stored(_filters(counts, sizes, passes))
    pairs = None
    for turn in range(passes):
        found = bits.where(F.col("pass") == turn).toArrow()
        filters = {length: np.zeros(size, U64) for length, size in sizes.items()}
        lengths, at, own = (found[c].to_numpy() for c in ("length", "at", "bits"))
        for length in sizes:
            mine = lengths == length
            filters[length][at[mine]] = own[mine].view(U64)
        probed = counts.mapInArrow(_prober(filters, sizes, passes, turn, alphabet), "word string, n long, other string")
        pairs = probed if pairs is None else pairs.union(probed)
    if pairs is None:
        pairs = counts.select("word", "n", F.col("word").alias("other")).where("false")
    # Equal characters in a row give the same word for several deletions.
    known = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.distinct().join(known, "other").select("word", "n", "other", "other_n")


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the word that it is most likely a misspelling of.

    ``words`` has a row for every occurrence of a ``word``; other columns are
    ignored, and so are nulls. Words count from ``shortest`` characters and
    ``least`` occurrences on. Returns ``word``, ``form`` (the most frequent
    near word, ties to the smallest, if it occurs at least ``ratio`` times as
    often; else null), ``root`` (where following the forms ends; the word
    itself if it has none), ``n``, ``n_near`` (how many words are near) and
    ``form_n``.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least))
    pairs = stored(near_words(counts))
    both = pairs.select("word", "n", "other", "other_n").union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    found = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= F.col("n") * ratio
    near = stored(
        found.select(
            "word", "n_near", F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")
        )
    )
    # Every step multiplies the count by the ratio, so the longest way is known; each turn doubles the steps taken.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    most = counts.agg(F.max("n")).first()[0] or 1
    steps, longest = 1, math.log(most / max(least, 1), max(ratio, 2)) if most > least else 0
    while steps < longest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return (
        counts.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
