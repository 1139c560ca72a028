"""Exact duplicates by deterministic block naming.

Each text, with its white space runs made single spaces, is cut into blocks of
a fixed size. The blocks are sorted, and a block's integer name is its place
in that order, so equal names mean equal blocks. Then adjacent pairs of names
are sorted and named the same way, until one name is left for each document.
Two documents are equal exactly when they had as many blocks and end with the
same name; no hash is trusted.

Sorting compares hashes first. The text of a block travels only where another
block has the same hash, which is where it could decide the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WHITESPACE, read_table, stored


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``keys`` replaced by the integer ``name`` of their values."""
    names = rows.select(*keys).distinct().orderBy(*keys).withColumn("name", F.monotonically_increasing_id())
    return rows.join(names, keys).drop(*keys)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 8192
) -> DataFrame:
    """One row for each row of ``docs``: which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. A null
    text equals an empty one. Exactly one row of a group is kept, also when
    rows repeat an id; a null id counts as larger than any other. An empty
    table gives no rows.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITESPACE, " ")
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        texts.withColumn("cut", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut))
        .select("row", "doc_id", F.sha2("text", 256).alias("sha"), F.size("cut").alias("n"), F.posexplode("cut"))
        .select(
            "row",
            "n",
            F.col("pos").alias("at"),
            F.when(F.col("pos") == 0, F.struct("doc_id", "sha")).alias("doc"),
            F.xxhash64("col").alias("hash"),
            F.col("col").alias("block"),
        )
    )
    met_again = blocks.groupBy("hash").count().where("count > 1").select("hash", F.lit(True).alias("again"))
    blocks = stored(
        blocks.join(met_again, "hash", "left").withColumn("block", F.when(F.col("again"), F.col("block")).otherwise(""))
    )
    documents = blocks.where("at = 0").select("row", "doc.doc_id", "doc.sha", F.col("n").alias("blocks"))

    level = _named(blocks.select("row", "n", "at", "hash", "block"), ["hash", "block"])
    longest = blocks.agg(F.max("n")).first()[0] or 1
    done = None
    while longest > 1:
        level = stored(level)
        single = level.where("n = 1").select("row", "name")
        done = single if done is None else done.unionByName(single)
        pairs = (
            level.where("n > 1")
            .groupBy("row", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("at") / 2).alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        level = _named(pairs, ["left", "right"])
        longest = (longest + 1) // 2
    last = level.select("row", "name")
    identities = stored(documents.join(last if done is None else done.unionByName(last), "row"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    groups = identities.groupBy("blocks", "name").agg(first, F.count("*").alias("group_size"))
    return identities.join(groups, ["blocks", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
