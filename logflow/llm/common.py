"""What the text jobs share: words, shingles and learning folds, and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.staging import stored

__all__ = ["fold", "labelled_texts", "read_table", "shingles", "stored", "words"]

#: ASCII white space, the only separator between words.
WHITESPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, WHITESPACE), "")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A row's learning fold: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most about ``most`` labelled texts, stored: ``doc_id``, ``text`` and ``label`` as an integer.

    They are drawn from the table of labels, by the hash of their ids, so only
    a bounded number of ids travels to the texts and no text is shuffled.
    """
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias(label))
    share = most / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return stored(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def shingles(words_col: str, make, width: int = 5) -> Column:
    """``make`` applied to each run of ``width`` words; shorter texts are one run, empty ones none.

    Takes the name of a column, so that the words are split once and not for each run.
    """
    n = F.size(words_col)
    starts = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n - (width - 1), F.lit(1)))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: make(F.slice(words_col, i, width)))
