"""Toxic texts by a subsequence string kernel with Nyström landmarks.

The kernel compares two words by the four-character subsequences they share,
within six characters and weighted down for each character skipped. An insult
with inserted characters or another ending therefore stays close to the plain
one. A passage is the sum of its words in the kernel's feature space, and a text
is as toxic as its most toxic passage, however much clean text surrounds it.

Landmarks are the words most tied to toxic texts in a bounded sample of the
labelled ones. Comparing texts with the landmarks alone (Nyström's method)
turns the kernel machine into a linear one with as many weights. Since the
kernel is a sum over subsequences, the fitted machine is then written out as
one weight for each subsequence, and scoring takes one pass over the words.

Labels are for whole texts. Learning therefore takes turns: the machine picks
the most toxic passage of each text and is then fitted to the picked ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, labelled_texts, read_table, words
from .hashing import Words, slices

#: Learning uses at most about so many labelled texts, chosen by the hash of their ids, and so many landmarks.
MAX_SAMPLE, MAX_LANDMARKS = 8000, 300
#: Words in a passage, and how often passages are picked and learned from.
PASSAGE, ROUNDS = 50, 4
DECAY = 0.5
_SPAN, _LENGTH = 6, 4
_TABLE_BITS = 22
_BYTES_AT_ONCE = 1_500_000
_SKIPPED = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Hashed subsequences of words: the word's number, the table slot and the weight, one skip pattern at a time.

    Words are lower-cased, lose ASCII punctuation and get a mark before and after them.
    """
    lengths = ends - starts + 2
    word = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(len(word)) - first[word] - 1
    text = data[np.clip(starts[word] + inside, 0, max(len(data) - 1, 0))] if len(data) else np.empty(0, np.uint8)
    text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint32)
    text[first], text[first + lengths - 1] = 1, 2
    kept = ~_SKIPPED[text]
    word, text = word[kept], text[kept]
    for skips in combinations(range(1, _SPAN), _LENGTH - 1):
        n = len(text) - skips[-1]
        if n <= 0:
            continue
        code = text[:n].copy()
        for at in skips:
            code = code * np.uint32(0x01000193) ^ text[at : at + n]
        code *= np.uint32(0x9E3779B1)
        whole = np.flatnonzero(word[:n] == word[skips[-1] :])
        yield word[whole], code[whole] >> np.uint32(32 - _TABLE_BITS), DECAY ** (skips[-1] - _LENGTH + 1)


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word the sum of ``table`` over its subsequences, with the word's own length in feature space made 1."""
    sums, squares = np.zeros(len(starts)), np.zeros(len(starts))
    for word, slot, weight in _subsequences(data, starts, ends):
        sums += np.bincount(word, table[slot], len(starts)) * weight
        squares += np.bincount(word, minlength=len(starts)) * weight**2
    return sums / np.sqrt(np.maximum(squares, 1e-9))


def _landmark_features(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slots that landmarks use, and each landmark's unit vector over them."""
    own = Words(pa.array([" ".join(landmarks)]))
    parts = [(w, s, np.full(len(w), x)) for w, s, x in _subsequences(own.data, own.starts, own.ends)]
    word, slot, weight = (np.concatenate(x) for x in zip(*parts))
    slots, column = np.unique(slot, return_inverse=True)
    vectors = np.zeros((len(own.starts), len(slots)), np.float32)
    np.add.at(vectors, (word, column), weight)
    return slots, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_passages(own: Words, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The value of each text's highest passage, 0 without words, and the words of these passages with their texts.

    Every run of ``PASSAGE`` words is a passage, and so is a shorter text as a
    whole. A word repeated at once counts once.
    """
    _, first, which = np.unique(own.hashes, return_index=True, return_inverse=True)
    values = _word_sums(own.data, own.starts[first], own.ends[first], table)[which]
    n = len(own.bounds) - 1
    text = np.repeat(np.arange(n), np.diff(own.bounds))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (own.hashes[1:] != own.hashes[:-1]) | (text[1:] != text[:-1])
    counted = np.flatnonzero(fresh)
    text = text[counted]
    bounds = np.searchsorted(text, np.arange(n + 1))
    sums = np.concatenate([[0.0], np.cumsum(values[counted])])

    begin = np.arange(len(text))
    end = np.minimum(begin + PASSAGE, bounds[text + 1])
    passage = (end - begin == PASSAGE) | (begin == bounds[text])
    begin, end, text = begin[passage], end[passage], text[passage]
    totals = sums[end] - sums[begin]
    best = np.full(n, -np.inf)
    np.maximum.at(best, text, totals)
    highest = np.flatnonzero(totals == best[text])
    highest = highest[np.unique(text[highest], return_index=True)[1]]
    lengths = end[highest] - begin[highest]
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    chosen = counted[np.repeat(begin[highest], lengths) + inside]
    return np.where(np.isfinite(best), best, 0.0) / PASSAGE, chosen, np.repeat(text[highest], lengths)


def _kernel_rows(landmarks: list[str], weights: np.ndarray):
    """Turns labelled texts into the kernel values of their highest passage by ``weights`` with every landmark."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, vectors = _landmark_features(landmarks)
        column = np.full(1 << _TABLE_BITS, -1, np.int32)
        column[slots] = np.arange(len(slots))
        table = np.zeros(1 << _TABLE_BITS, np.float32)
        table[slots] = weights
        for part in slices(batches, _BYTES_AT_ONCE // 5, "text"):
            own = Words(part["text"])
            _, chosen, text = _top_passages(own, table)
            norm = np.zeros(len(chosen))
            kept = []
            for word, slot, weight in _subsequences(own.data, own.starts[chosen], own.ends[chosen]):
                norm += np.bincount(word, minlength=len(norm)) * weight**2
                hit = column[slot] >= 0
                kept.append((word[hit], column[slot[hit]], np.full(hit.sum(), weight)))
            means = np.zeros((len(part), len(slots)))
            for word, slot, weight in kept:
                np.add.at(means, (text[word], slot), weight / np.sqrt(norm[word]) / PASSAGE)
            kernel = (means @ vectors.T).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part["toxic"], pa.array(list(kernel), pa.list_(pa.float32()))], ["toxic", "kernel"]
            )

    return rows


def _fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 3e-4, steps: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton's method; classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = np.where(y, 1.0, -1.0)
    weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        active = sign * (x @ w) < 1
        curve, pull = ridge.copy(), np.zeros(len(w))
        for rows in np.array_split(np.flatnonzero(active), 1 + len(x) // 4096):
            xa = x[rows].astype(float)
            curve += (xa * weight[rows, None]).T @ xa
            pull += xa.T @ (weight[rows] * sign[rows])
        new = np.linalg.solve(curve, pull)
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], w[-1]


def _calibrate(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by logistic regression.

    Newton's steps are halved until they bring the loss down; where few texts
    are cleanly apart, whole ones would leap ever further.
    """
    x = np.stack([margin, np.ones_like(margin)], axis=1)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - (x @ w)[y].sum() + 5e-4 * (w @ w)

    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - y) + 1e-3 * w)
        while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
            step /= 2
        w = w - step
    return float(w[0]), float(w[1])


class ToxicityModel:
    """Weights of subsequences; ``score`` adds them up over the words of each passage."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, slope: float, offset: float) -> None:
        self.slots, self.weights, self.slope, self.offset = slots, weights, slope, offset

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``toxicity``, from 0 to 1, in place of the text column.

        Null and empty texts have no toxic word. A column named ``toxicity`` is replaced.
        """
        slots, weights, slope, offset = self.slots, self.weights, self.slope, self.offset
        kept = [f for f in docs.schema.fields if f.name not in (text_col, "toxicity")]

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << _TABLE_BITS, np.float32)
            table[slots] = weights

            for part in slices(batches, _BYTES_AT_ONCE, text_col):
                margin = slope * _top_passages(Words(part[text_col]), table)[0] + offset
                probability = pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
                yield pa.RecordBatch.from_arrays(
                    [*(part[f.name] for f in kept), probability], [*(f.name for f in kept), "toxicity"]
                )

        out = docs.select(*(f.name for f in kept)).schema.add("toxicity", "double")
        return docs.mapInArrow(scores, out)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` marks (``doc_id``, ``toxic`` 0 or 1).

    Uses at most about ``MAX_SAMPLE`` of them; rows without a label don't
    count. Without any toxic text, every text scores low. Where toxic texts
    hold no word of two characters, all texts score their share.
    """
    sample = labelled_texts(docs, labels, "toxic", MAX_SAMPLE)
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 1.0, 6.0 if rate else -6.0)
    tie = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    # With its two marks, a word of one character is too short for the kernel.
    characters = F.octet_length(F.regexp_replace("word", r"\p{Punct}", ""))
    landmarks = (
        sample.select("toxic", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where((F.length("word") < 100) & (characters >= _LENGTH - 2))
        .select("word", tie.alias("tie"))
        .orderBy(F.desc("tie"), "word")
        .limit(MAX_LANDMARKS)
        .collect()
    )
    if not landmarks:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 1.0, float(np.log(rate / (1 - rate))))
    ties = np.array([row.tie for row in landmarks])
    landmarks = [row.word for row in landmarks]

    slots, vectors = _landmark_features(landmarks)
    values, basis = np.linalg.eigh(vectors.astype(float) @ vectors.T)
    basis = basis[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    basis = basis.astype(np.float32)
    # Texts without any likeness to a landmark, empty ones included, aren't toxic; a tenth more rows say so.
    unlike = np.zeros((1 + sample.count() // 10, basis.shape[1]), np.float32)
    weights, clean = vectors.T @ np.maximum(ties, 0.0) ** 2, [unlike]
    for turn in range(ROUNDS + 1):
        rows = sample.mapInArrow(_kernel_rows(landmarks, weights), "toxic int, kernel array<float>").toArrow()
        toxic = rows["toxic"].to_numpy() == 1
        mapped = rows["kernel"].combine_chunks().flatten().to_numpy().reshape(len(toxic), -1) @ basis
        if turn == ROUNDS:
            break
        # All passages of a clean text are clean, so those of earlier turns stay.
        clean.append(mapped[~toxic])
        known = np.vstack([mapped[toxic], *clean])
        size = float(np.sqrt(np.einsum("ij,ij->", known, known) / len(known))) or 1.0
        known /= size
        w, _ = _fit_machine(known, np.arange(len(known)) < toxic.sum())
        weights = vectors.T @ (basis @ w) / size
    margin = np.append(mapped @ w / size, np.zeros(len(unlike)))
    slope, offset = _calibrate(margin, np.append(toxic, np.zeros(len(unlike), bool)))
    return ToxicityModel(slots, weights, slope, offset)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside fold 0 (``held_out``)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id")) != 0))
    return model.score(docs).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
