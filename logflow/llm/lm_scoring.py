"""Language-model scores by a weighted backoff automaton.

The states of the automaton are the n-grams seen in the texts to learn from. A
state has an arc for each word that followed it, with the share of its visits
that took the arc, and a failure arc to the state one word shorter. Both are
weighted so that the probabilities of all next words add up to one:

    p(word | state) = (1 - b) * count(state, word) / count(state) + b * p(word | shorter state)

with the backoff weight ``b``. At the end of the failure arcs stand the smoothed
counts of single words, which also give every unknown word a probability. A
text is scored in one pass from left to right: the state at a word is the words
before it, and the logarithms of the arcs taken are added up.

No machine holds the automaton. Texts are dealt into blocks, and each block
asks for the counts of just the n-grams it contains; every n-gram belongs to
one of as many ranges of hash values, where the blocks' own counts are added
up and sent back. Requests are sorted 64-bit hashes, so a frequent word costs
one number per block.
"""

from __future__ import annotations

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_table, stored
from .hashing import U64, Words, mix

#: About so many characters of text make a block, which one task holds.
BLOCK_CHARACTERS = 8_000_000
#: The automaton is built for so many tokens of a block at a time, or for one longer text.
TOKENS_AT_ONCE = 200_000
_END = U64(0x5851F42D4C957F2D)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal rank side by side, which compress well when the leading ones are mostly zero."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts, each closed by an end token, and where each text begins."""
    words = [Words(chunk) for chunk in texts.chunks]
    tokens = [np.insert(w.hashes, w.bounds[1:], _END) for w in words]
    sizes = np.concatenate([np.diff(w.bounds) + 1 for w in words])
    return np.concatenate(tokens), np.cumsum(sizes) - sizes


def _ngrams(tokens: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order`` tokens up to each place; before a text stand end tokens."""
    grams = tokens
    for back in range(1, order):
        before = np.full(len(tokens), _END)
        before[back:] = tokens[:-back]
        for k in range(back):
            at = starts + k
            before[at[at < np.append(starts[1:], len(tokens))]] = _END
        grams = mix(grams * U64(0x9E3779B97F4A7C15) + before)
    return grams


def _ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """Where the keys of each of ``n`` equal ranges of hash values begin and end, in sorted ``keys``."""
    limits = np.array([(i << 64) // n for i in range(1, n)], U64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])


def _requests(blocks: int, order: int):
    def ask(texts: pa.Table) -> pa.Table:
        tokens, starts = _tokens(texts["text"])
        learn = np.repeat(texts["learn"].to_numpy(), np.diff(np.append(starts, len(tokens))))
        rows = []
        for size in range(1, order + 1):
            keys, which = np.unique(_ngrams(tokens, starts, size), return_inverse=True)
            counts = np.bincount(which, learn, len(keys)).astype(np.uint32)
            bounds = _ranges(keys, blocks)
            for part, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                if low < high:
                    steps = np.diff(keys[low:high], prepend=U64(0))
                    rows.append((texts["block"][0].as_py(), size, part, _pack(steps), _pack(counts[low:high])))
        names = ["block", "size", "part", "keys", "counts"]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return ask


def _add_up(requests: pa.Table) -> pa.Table:
    """Answers the requests for one range of n-grams with the counts over all blocks."""
    keys = [np.cumsum(_unpack(k.as_py(), U64), dtype=U64) for k in requests["keys"]]
    own = np.concatenate([_unpack(c.as_py(), np.uint32) for c in requests["counts"]])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, own, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(x) for x in np.split(totals[which], ends[:-1])]
    first = np.arange(len(keys)) == 0
    return requests.select(["block", "size", "part"]).append_column("counts", pa.array(answers, pa.binary())).append_column(
        "tokens", pa.array(first * int(own.sum()))
    ).append_column("types", pa.array(first * int((totals > 0).sum())))


class Automaton:
    """The part of the automaton that a few texts can visit.

    State 0 knows no words. Every other state is an n-gram, or the beginning of
    a text. ``arcs`` has the number of the arc that leaves a state with a word,
    under ``state * types + word``; ``weights`` and ``targets`` are the arcs'
    log10 probabilities and the states they lead to. ``fails`` is each state's
    failure arc, which costs ``failure``.
    """

    def __init__(self, types: int, failure: float) -> None:
        self.types, self.failure, self.begin = types, failure, 0
        self.arcs: dict[int, int] = {}
        self.weights, self.targets, self.fails = array("d"), array("q"), array("q", [0])

    def add_states(self, fails: np.ndarray) -> int:
        """Adds a state for each failure arc; returns the number of the first."""
        first = len(self.fails)
        self.fails.frombytes(fails.astype(np.int64).tobytes())
        return first

    def add_arcs(self, states: np.ndarray, words: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> None:
        first = len(self.weights)
        self.arcs.update(zip((states * self.types + words).tolist(), range(first, first + len(words))))
        self.weights.frombytes(weights.astype(np.float64).tobytes())
        self.targets.frombytes(targets.astype(np.int64).tobytes())

    def score(self, words: list[int]) -> float:
        """Reads a text from left to right and adds up the arcs taken."""
        arcs, types, weights, targets, fails = self.arcs, self.types, self.weights, self.targets, self.fails
        state, total = self.begin, 0.0
        for word in words:
            arc = arcs.get(state * types + word)
            while arc is None:
                total += self.failure
                state = fails[state]
                arc = arcs.get(state * types + word)
            total += weights[arc]
            state = targets[arc]
        return total


def _walk(tokens: np.ndarray, starts: np.ndarray, tables: list, backoff: float, tokens_seen: int, types_seen: int):
    """Scores a few texts with their part of the automaton: known tokens, base score and score of each.

    ``tables`` has the sorted n-grams of each size, from single words up, and their counts.
    """
    order = len(tables)
    before = np.zeros(len(tokens), np.int64)  # the state of the size - 1 words before each place
    for size, (ngrams_seen, ngram_counts) in enumerate(tables, 1):
        keys, first, which = np.unique(_ngrams(tokens, starts, size), return_index=True, return_inverse=True)
        counts = ngram_counts[np.searchsorted(ngrams_seen, keys)]
        seen, ngrams = counts[which], first
        if size == 1:
            words, known = which, seen > 0
            probability = (seen + 0.5) / (tokens_seen + 0.5 * (types_seen + 1))
            base = np.log10(probability)
            text_count = int(counts[np.searchsorted(keys, _END)])
            automaton = Automaton(len(keys), math.log10(backoff))
            after = np.zeros(len(tokens), np.int64)
        else:
            arcs = (1 - backoff) * seen / np.maximum(contexts, 1) + backoff * probability
            probability = np.where(contexts > 0, arcs, probability)
            first = first[counts > 0]
        shorter = after
        if size < order:  # these n-grams are states themselves, and one more is the beginning of a text
            state = automaton.add_states(np.append(shorter[ngrams], automaton.begin))
            after = np.where(seen > 0, state + which, shorter)
        automaton.add_arcs(before[first], words[first], np.log10(probability[first]), after[first])
        if size < order:
            automaton.begin = state + len(keys) if text_count else 0
            before = np.empty_like(after)
            before[1:] = after[:-1]
            before[starts] = automaton.begin
        contexts = np.empty_like(seen)
        contexts[1:] = seen[:-1]
        contexts[starts] = text_count
    ends = np.append(starts[1:], len(tokens))
    scores = [automaton.score(words[low:high].tolist()) for low, high in zip(starts, ends)]
    return np.add.reduceat(known.astype(np.int64), starts), np.add.reduceat(base, starts), np.array(scores)


def _scorer(order: int, backoff: float, tokens_seen: int, types_seen: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, starts = _tokens(texts["text"])
        answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
        sizes = answers["size"].to_numpy()
        tables = []
        for size in range(1, order + 1):
            counts = [_unpack(answers["counts"][int(i)].as_py(), np.int64) for i in np.flatnonzero(sizes == size)]
            tables.append((np.unique(_ngrams(tokens, starts, size)), np.concatenate(counts)))
        bounds = np.append(starts, len(tokens))
        results, low = [], 0
        while low < len(starts):  # one text at least
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + TOKENS_AT_ONCE, "right")) - 1)
            part = tokens[bounds[low] : bounds[high]], starts[low:high] - bounds[low]
            results.append(_walk(*part, tables, backoff, tokens_seen, types_seen))
            low = high
        columns = [np.diff(bounds), *map(np.concatenate, zip(*results))]
        return pa.table(
            [texts["doc_id"], texts["learn"], *map(pa.array, columns)],
            ["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_texts(docs: DataFrame, learn: Column, order: int = 2, backoff: float = 0.6) -> DataFrame:
    """Scores every text with a model learned from the rows where ``learn`` is true.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``learn``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that the texts to learn from
    have), ``train_tokens`` (how many those texts have in all), ``base_score``
    and ``score``: the log10 probabilities of the text under the single-word
    model and under the automaton. Null and empty texts are an end alone.
    Repeated rows are counted and scored each. A null ``learn`` counts as false.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), text.alias("text"))
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    requests = docs.select("block", "learn", "text").groupBy("block").applyInArrow(
        _requests(blocks, order), "block int, size int, part int, keys binary, counts binary"
    )
    answers = stored(
        requests.groupBy("size", "part").applyInArrow(
            _add_up, "block int, size int, part int, counts binary, tokens long, types long"
        )
    )
    tokens_seen, types_seen = answers.where("size = 1").agg(F.sum("tokens"), F.sum("types")).first()
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.groupBy("block").cogroup(answers.select("block", "size", "part", "counts").groupBy("block"))
    return scored.applyInArrow(
        _scorer(order, backoff, tokens_seen or 0, types_seen or 0),
        f"doc_id {doc_id}, learn boolean, n_tokens long, n_known long, base_score double, score double",
    ).withColumn("train_tokens", F.lit(tokens_seen or 0).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from those outside fold 1 (``held_out``)."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id")) != 1)
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
