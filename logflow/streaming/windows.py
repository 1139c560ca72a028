"""Ad clicks per time window while access logs keep arriving, with late clicks counted apart.

A window closes once a click has arrived that is later than its end by the
wait. A click is late if its window had closed before its file arrived; files
arrive in the order of their modification times, whatever micro-batch takes
them. Each micro-batch ``n`` writes

* ``closed/batch=<n>``: the windows that it closes, with their clicks;
* ``late/batch=<n>``: the late clicks that it brings;
* ``open/batch=<n>``: the windows still open, and the latest click so far.

It reads only the open windows of the batch before, and a repeated batch
rewrites its own folders with the same rows, so restarts lose and double
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.logtime import log_time_utc
from logflow.operators.identity import is_click, loose_identity
from logflow.operators.parsing import parse_access_lines
from logflow.streaming.jobs import DEFAULT_MAX_FILES_PER_TRIGGER, DEFAULT_TRIGGER, stream_log_lines

_WINDOWS = "start timestamp_ntz, clicks long"


def _ends(seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), F.col("start"))


def _take_clicks(output_dir: str, window_seconds: int, wait_seconds: int):
    out = output_dir.rstrip("/")

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = f"{_WINDOWS}, latest timestamp_ntz"
        before = spark.createDataFrame([], schema)
        if batch_id > 0:
            before = spark.read.schema(schema).parquet(f"{out}/open/batch={batch_id - 1}")
        latest = before.agg(F.max("latest")).first()[0]

        # One row for each file and window from here on.
        found = batch.groupBy("arrived", "file", "start").agg(F.count("*").alias("clicks"), F.max("time").alias("latest")).persist()
        files = found.groupBy("arrived", "file").agg(F.max("latest").alias("latest"))
        earlier = Window.orderBy("arrived", "file").rowsBetween(Window.unboundedPreceding, -1)
        known = F.lit(latest).cast("timestamp_ntz")
        files = files.select("file", F.greatest(F.max("latest").over(earlier), known).alias("seen"))
        closed_by = F.timestamp_add("SECOND", F.lit(-wait_seconds), F.col("seen"))
        judged = found.join(files, "file").withColumn("late", F.coalesce(_ends(window_seconds) <= closed_by, F.lit(False)))
        late = judged.where("late").groupBy("start").agg(F.sum("clicks").alias("clicks"))
        late.write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

        newest = found.agg(F.greatest(F.max("latest"), known)).first()[0]
        found_now = judged.where("NOT late").select("start", "clicks")
        windows = before.where("start is not null").select("start", "clicks").union(found_now)
        windows = windows.groupBy("start").agg(F.sum("clicks").alias("clicks"))
        closes = _ends(window_seconds) <= F.timestamp_add("SECOND", F.lit(-wait_seconds), F.lit(newest).cast("timestamp_ntz"))
        closes = F.coalesce(closes, F.lit(False))
        windows.where(closes).write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
        progress = spark.createDataFrame([(None, 0, newest)], schema)
        still = windows.where(~closes).withColumn("latest", F.lit(None).cast("timestamp_ntz")).union(progress)
        still.coalesce(1).write.mode("overwrite").parquet(f"{out}/open/batch={batch_id}")
        found.unpersist()

    return take


def start_click_windows_stream(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    checkpoint_dir: str,
    window_seconds: int = 600,
    wait_seconds: int = 7200,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Count identified ad clicks per window as log files arrive; clicks without a readable time are left out."""
    lines = stream_log_lines(spark, pattern, max_files_per_trigger).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("arrived")
    )
    clicks = parse_access_lines(lines, keep=["file", "arrived"]).where(loose_identity() & is_click())
    timed = clicks.select("file", "arrived", log_time_utc("date_time").alias("time")).where("time is not null")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col("time"))
    start = F.timestamp_add("SECOND", F.floor(seconds / window_seconds) * window_seconds, epoch)
    writer = (
        timed.withColumn("start", start)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_take_clicks(output_dir, window_seconds, wait_seconds))
    )
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_click_windows(spark: SparkSession, output_dir: str, with_open: bool = False) -> DataFrame:
    """The closed windows: ``window_start`` (UTC), ``clicks`` in time and ``late_clicks``.

    ``with_open`` adds the windows still open, as at the end of all input.
    """
    out = output_dir.rstrip("/")

    def rows(table: str) -> DataFrame:
        return spark.read.schema(f"{_WINDOWS}, batch long").parquet(f"{out}/{table}")

    nothing = F.lit(0).cast("long")
    found = rows("closed").select("start", "clicks", nothing.alias("late"))
    found = found.union(rows("late").select("start", nothing, "clicks"))
    if with_open:
        last = rows("open").agg(F.max("batch")).first()[0]
        found = found.union(rows("open").where((F.col("batch") == last) & F.col("start").isNotNull()).select("start", "clicks", nothing))
    totals = found.groupBy("start").agg(F.sum("clicks").alias("clicks"), F.sum("late").alias("late_clicks"))
    return totals.select(F.col("start").cast("string").alias("window_start"), "clicks", "late_clicks")
