"""Daily requests, ad clicks and subscribers, kept up to date as log files arrive.

The store is a folder that only ever grows by whole batches:

* ``counts/batch=<n>/day=<d>``: what batch ``n`` brought for a day, one row per
  subscriber, so that subscribers can be told apart later;
* ``totals/batch=<n>``: the new totals of the days that the batch touched;
* ``files/batch=<n>``: the log files it counted;
* ``commits/batch=<n>``: written last. A batch without it is ignored, and the
  next run writes it anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.identity import is_click, loose_identity
from logflow.operators.parsing import parse_access_lines
from logflow.sources.logs import log_lines

_COUNTS = "number string, requests long, clicks long, batch long, day string"


def _committed(spark: SparkSession, store_dir: str, table: str, schema: str) -> DataFrame:
    """The rows of all finished batches in one table of the store."""
    try:
        commits = spark.read.schema("files long, batch long").parquet(f"{store_dir}/commits").select("batch").distinct()
        return spark.read.schema(schema).parquet(f"{store_dir}/{table}").join(F.broadcast(commits), "batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def update_daily_totals(spark: SparkSession, logs: str | Sequence[str] | DataFrame, store_dir: str) -> int:
    """Count the log files that the store doesn't have yet; returns how many those were.

    ``logs`` is paths or globs, or a DataFrame straight from a text read; it may
    name files that were counted before, by their path. Only days with lines in
    the new files are totalled again. Let one update run at a time.
    """
    store = store_dir.rstrip("/")
    files = spark.createDataFrame([(f,) for f in log_lines(spark, logs).inputFiles()], "file string").distinct()
    known = _committed(spark, store, "files", "file string, batch long")
    new = [r.file for r in files.join(known, "file", "left_anti").collect()]
    if not new:
        return 0
    batch = (known.agg(F.max("batch")).first()[0] or 0) + 1

    identified = loose_identity()
    counts = (
        parse_access_lines(log_lines(spark, [unquote(f) for f in new]))
        .select(
            log_time_utc("date_time").cast("date").cast("string").alias("day"),
            F.when(identified, resolve_mobile_number("msisdn", "xcall")).alias("number"),
            F.coalesce(identified & is_click(), F.lit(False)).cast("long").alias("click"),
        )
        .groupBy("day", "number")
        .agg(F.count("*").alias("requests"), F.sum("click").alias("clicks"))
    )
    counts.write.mode("overwrite").partitionBy("day").parquet(f"{store}/counts/batch={batch}")

    stored = spark.read.schema(_COUNTS).parquet(f"{store}/counts")
    days = [r.day for r in stored.where(F.col("batch") == batch).select("day").distinct().collect()]
    touched = F.col("day").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("day").isNull()
    finished = _committed(spark, store, "counts", _COUNTS).select(stored.columns)
    rows = finished.union(stored.where(F.col("batch") == batch)).where(touched)
    per_number = rows.groupBy("day", "number").agg(F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"))
    totals = per_number.groupBy("day").agg(
        F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"), F.count("number").alias("subscribers")
    )
    totals.write.mode("overwrite").parquet(f"{store}/totals/batch={batch}")
    spark.createDataFrame([(f,) for f in new], "file string").write.mode("overwrite").parquet(f"{store}/files/batch={batch}")
    done = spark.createDataFrame([(len(new),)], "files long").coalesce(1)
    done.write.mode("overwrite").parquet(f"{store}/commits/batch={batch}")
    return len(new)


def read_daily_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current totals, one row per UTC day: ``day`` (null if unreadable), ``requests``, ``clicks``, ``subscribers``."""
    columns = ["requests", "clicks", "subscribers"]
    schema = "day string, requests long, clicks long, subscribers long, batch long"
    totals = _committed(spark, store_dir.rstrip("/"), "totals", schema)
    latest = totals.groupBy("day").agg(F.max_by(F.struct(*columns), "batch").alias("latest"))
    return latest.select("day", *(f"latest.{c}" for c in columns))
