"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item is contained in a document when the document holds at least a given
share of the item's distinct word shingles. A Jaccard search would miss short
items in long documents, so only the items are sketched: by their smallest
shingle hashes. A document is a candidate when it holds any hash of an item's
sketch, however long it is.

Items are partitioned by size, and a partition sets the length of its
sketches. An item of ``n`` shingles may lack ``(1 - threshold) * n`` of them,
so with one hash more no document that contains it is missed.

Candidates are then compared on their full sets of shingles, as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, shingles, stored, words

#: Sketches of at most so many hashes are sent to all executors (16 bytes each); larger ones are joined by a shuffle.
BROADCAST_HASHES = 500_000


def _sketches(items: DataFrame, threshold: float) -> DataFrame:
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    length = (largest - F.ceil(largest * threshold - 1e-6) + 1).cast("int")
    return (
        items.withColumn("size_class", F.floor(F.log2(F.size("shingles"))))
        .withColumn("hashes", F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s))))
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))
    )


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """The items (``item_id``, ``text``) that documents (``doc_id``, ``text``) contain.

    Returns one row for each document and item: ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``. A text with
    fewer than ``width`` words is a single shingle; null and empty texts
    contain nothing and are contained in nothing. Of rows that repeat an id,
    the best match counts. Other columns are ignored.
    """

    def as_text(run):
        return F.array_join(run, " ")

    items = stored(
        items.select("item_id", words(F.col("text")).alias("words"))
        .select("item_id", F.array_distinct(shingles("words", as_text, width)).alias("shingles"))
        .where(F.size("shingles") > 0)
    )
    sketches = stored(_sketches(items, threshold))
    if sketches.count() <= BROADCAST_HASHES:
        sketches = F.broadcast(sketches)

    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    hashes = texts.select("doc_id", F.explode(shingles("words", lambda run: F.xxhash64(as_text(run)), width)).alias("hash"))
    candidates = stored(hashes.join(sketches, "hash").select(F.col("doc_id").alias("candidate"), "item_id").distinct())

    shared = F.size(F.array_intersect("doc_shingles", "shingles"))
    return (
        texts.join(candidates.select("candidate").distinct(), F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
        .select("doc_id", F.array_distinct(shingles("words", as_text, width)).alias("doc_shingles"))
        .join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")))
        .join(items, "item_id")
        .select("doc_id", "item_id", F.size("shingles").alias("item_shingles"), shared.alias("shared_shingles"))
        .where(F.col("shared_shingles") >= F.col("item_shingles") * threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("item_shingles").alias("item_shingles"), F.max("shared_shingles").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
