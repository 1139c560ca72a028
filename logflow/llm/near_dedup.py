"""Near duplicates by a multi-index Hamming join over MinHash signatures.

A document's signature has 28 symbols of 16 bits, each taken from the smallest
value that one hash function gives to its word shingles. Two documents agree
in a symbol about as often as their shingle sets overlap. The signature is cut
into 7 chunks of 4 symbols. Of two signatures that differ in at most 13
symbols, some chunk differs in at most one (else there were 14), so each chunk
is indexed four times, every time with another symbol left out: all pairs up
to that distance share an index key. Pairs further apart mostly do as well; a
pair at a similarity of 0.75 has no common key with a chance below 0.0001.

Documents with equal sets are one class, searched once. The classes under a
key are first compared with the smallest among them. Members that this leaves
in different components are then compared with each other, so a large group of
near copies costs one comparison per member, and still no link is lost.

Links are confirmed on the full sets. Since texts made from the same one may be
many and yet too different for a link, pairs first pass a test that no link can
fail: every shingle flips one of 1024 bits, so at least as many shingles are in
one set only as there are bits that differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.components import components

from .common import read_table, stored
from .hashing import U64, distinct_sets, mix, shingle_hashes, slices, word_hashes

CHUNKS, SYMBOLS = 7, 4
_FUNCTIONS = mix(np.arange(100, 100 + CHUNKS * SYMBOLS, dtype=U64)) | U64(1)
_PARITY_BITS = 1024
_PARITIES = [f"parity_{i}" for i in range(_PARITY_BITS // 64)]
_BYTES_AT_ONCE = 2_000_000


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_sets(*shingle_hashes(*word_hashes(texts), width))


def _index_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The index keys of non-empty sets: one row each, a key for every chunk and left-out symbol."""
    least = np.stack([np.minimum.reduceat(sets * f, starts) for f in _FUNCTIONS], axis=1)
    symbols = (mix(least) & U64(0xFFFF)).reshape(-1, CHUNKS, SYMBOLS)
    keys = []
    for left_out in range(SYMBOLS):
        key = np.broadcast_to(np.arange(CHUNKS, dtype=U64) * U64(SYMBOLS) + U64(left_out), symbols.shape[:2])
        for k in range(SYMBOLS):
            if k != left_out:
                key = mix(key * U64(0x10001) + symbols[:, :, k])
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BYTES_AT_ONCE, "text"):
            sets, bounds = _sets(batch["text"], width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            set_id = np.zeros((2, len(batch)), np.int64)
            keys = np.empty((0, CHUNKS * SYMBOLS), np.int64)
            if len(full):
                starts = bounds[:-1][full]
                set_id[:, full] = [np.add.reduceat(x, starts).view(np.int64) for x in (sets, mix(sets))]
                keys = _index_keys(sets, starts)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * keys.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *map(pa.array, set_id), pa.ListArray.from_arrays(ends, keys.ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return sketch


def _set_reader(width: int):
    """Each text's set as an array, and the parity bits of its shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BYTES_AT_ONCE, "text"):
            sets, bounds = _sets(batch["text"], width)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            bit = row * _PARITY_BITS + (sets & U64(_PARITY_BITS - 1)).astype(np.int64)
            odd = np.bincount(bit, minlength=len(batch) * _PARITY_BITS).astype(np.uint8) & 1
            parities = np.packbits(odd.reshape(len(batch), -1), axis=1).view(np.int64)
            shingles = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), shingles, *(pa.array(p) for p in parities.T)],
                ["doc_id", "n", "shingles", *_PARITIES],
            )

    return read


def _may_link(one: str, two: str, percent: int) -> Column:
    """False only for rows ``one`` and ``two`` whose sets can't have ``percent`` of their union in common."""
    apart = F.lit(0)
    for name in _PARITIES:
        apart = apart + F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{two}.{name}")))
    return apart * (100 + percent) <= (F.col(f"{one}.n") + F.col(f"{two}.n")) * (100 - percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id`` long, ``text``): its component of near duplicates.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` of their union in common. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (the document is that smallest one). A text with fewer
    words is a single shingle. Texts without words are linked with nothing,
    and neither are rows without an id. Rows that repeat an id count as one
    document and share its component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        docs.mapInArrow(
            _sketcher(width), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
        )
    )
    set_cols = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*set_cols).agg(F.min("doc_id").alias("class_id")))

    keys = filled.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = keys.select("doc_id", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    shared = stored(keys.join(leaders.where("leader < last").select("key", "leader"), "key"))
    schema = ", ".join(["doc_id long, n long, shingles array<long>", *(f"{name} long" for name in _PARITIES)])
    compared = docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_set_reader(width), schema)
    compared = stored(compared.where("n > 0"))
    marks = compared.select("doc_id", "n", *_PARITIES)

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (compared.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        common = F.size(F.array_intersect("set_a", "set_b"))
        together = F.size("set_a") + F.size("set_b")
        linked = common * (100 + percent) >= together * percent
        return stored(pairs.join(a, "a").join(b, "b").where(linked).select("a", "b"))

    to_leader = shared.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    same_id = filled.join(classes, set_cols).where("doc_id <> class_id")
    near = (
        to_leader.distinct()
        .join(marks.alias("one"), F.col("a") == F.col("one.doc_id"))
        .join(marks.alias("two"), (F.col("b") == F.col("two.doc_id")) & _may_link("one", "two", percent))
        .select("a", "b")
    )
    links = confirmed(near).union(same_id.select("doc_id", "class_id"))
    found = components(links)

    member = shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    apart = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    member = stored(member.join(apart.where("low < high").select("key"), "key"))
    own_keys = member.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    member = stored(member.join(marks, "doc_id").join(own_keys, "doc_id"))
    close = (F.col("one.component") < F.col("two.component")) & _may_link("one", "two", percent)
    # A pair may share many keys, and is compared at the smallest of them.
    close = close & (F.array_min(F.array_intersect("one.keys", "two.keys")) == F.col("one.key"))
    rest = (
        member.alias("one")
        .join(member.alias("two"), (F.col("one.key") == F.col("two.key")) & close)
        .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b"))
        .distinct()
    )
    more = confirmed(rest.join(to_leader.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti"))
    found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
