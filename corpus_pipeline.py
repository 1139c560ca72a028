"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
stay, with all their columns; the last one returns their token ids. ``run``
applies them to the ``documents`` table and keeps every result as Parquet in
the session's checkpoint folder. The duplicate stages tell rows apart by a number
of their own, so repeated or missing ids do no harm there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.bpe_reuse import encode_and_decode
from logflow.llm.common import read_table, stored
from logflow.llm.decontaminate import contained_items
from logflow.llm.exact_dedup import exact_duplicates
from logflow.llm.near_dedup import near_duplicates
from logflow.llm.toxicity import fit_toxicity


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, each with a stored ``number``."""
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("number").alias("doc_id"), "row.text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are more likely toxic than not, judged by the labelled documents.

    Only texts and ids are scored; the few documents to drop are then taken out by id and text.
    """
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    digest = F.xxhash64("text")
    scored = model.score(docs.select(F.col("doc_id").alias("toxic_id"), digest.alias("toxic_text"), "text"))
    toxic = stored(scored.where("toxicity >= 0.5").select("toxic_id", "toxic_text").distinct())
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["toxic_id"]) & (digest == toxic["toxic_text"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts, the one with the smallest id."""
    numbered = _numbered(docs)
    found = exact_duplicates(_texts(numbered))
    return _first_of(numbered, found.select(F.col("doc_id").alias("number"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    numbered = _numbered(docs)
    found = near_duplicates(_texts(numbered))
    return _first_of(numbered, found.select(F.col("doc_id").alias("number"), F.col("component_id").alias("group")))


def _first_of(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id of each group (``number``, ``group``); a missing id counts as the largest."""
    ids = numbered.select("number", F.col("row.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "number")
    kept = groups.join(ids, "number").groupBy("group").agg(F.min(order).alias("first")).select("first.number")
    return numbered.join(kept, "number", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain an item of the ``benchmark`` table. Rows that share an id go or stay together."""
    leaks = contained_items(docs, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("leaked"))
    return docs.join(leaks.distinct(), docs["doc_id"].eqNullSafe(F.col("leaked")), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left: ``doc_id``, ``n_tokens`` and ``ids``."""
    encoded = encode_and_decode(docs, "word_bpe_49k.json")
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return encoded.select("doc_id", "n_tokens", ids.alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
