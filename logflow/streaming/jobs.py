"""The log jobs kept current while rotated logs keep arriving.

Each job watches a glob of log files with Spark's file stream source: every
new file (plain or gzip, complete when it appears) is read once, and the set
of files already taken is kept in the checkpoint, so a stopped job resumes
where it left off without losing or repeating a file.

* :func:`start_interaction_export_stream` appends the export's CSV lines
  (clicks and visits of each new file) to a text folder. The file sink commits
  each micro-batch atomically in its ``_spark_metadata`` log; readers of the
  folder see only committed files.
* :func:`start_click_report_stream` runs the SQL click report over a
  streaming view of the parsed lines and appends the rows to a Parquet folder.
* :func:`start_status_counts_stream` keeps running counts per method and
  status in the state store. Each micro-batch writes the groups it changed
  into ``changes/batch_id=<n>``, and every ``snapshot_every`` batches the
  whole current table into ``snapshots/batch_id=<n>`` (folded from the
  previous snapshot and the changes since, so each snapshot reads a bounded
  amount). A replayed batch rewrites the same folders with the same rows, so
  counts never double across restarts. :func:`read_status_counts` folds the
  latest snapshot and the changes after it. The state holds one row per
  (method, status).

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, e.g.
``{"processingTime": "1 minute"}`` to run continuously or
``{"availableNow": True}`` to take what has arrived and stop.

The file source lists every file matching the pattern at each trigger, so
point it at the folder where new logs land rather than at years of archive;
``source_options`` passes file-source options such as ``maxFileAge`` or
``latestFirst`` through.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.logtime import register_format_log_time
from logflow.operators.csv_encoding import render_csv_rows
from logflow.operators.interactions import INTERACTION_COLUMNS, tagged_interactions
from logflow.operators.parsing import parse_access_lines
from logflow.operators.reports import count_by_verb_status
from logflow.plans.export import DEFAULT_OPTIONS, ExportOptions
from logflow.plans.sql_reports import CLICK_REPORT_SQL
from logflow.sources.logs import LINE_SEP

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

# Files taken per micro-batch unless the caller says otherwise, so that a
# backlog (a first start over a full archive) is worked off in bounded
# batches instead of one enormous one.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000

# Spark ignores new files dated further than this behind the newest one taken.
# Logs may arrive late with their old dates, so the default leaves out none.
DEFAULT_MAX_FILE_AGE = "36500d"


# Spark lists new files with a task for each path, up to 10,000 at a time, and what
# every task reports to the driver outweighs its few file names many times.
LISTING_TASKS = 32


def _list_with_few_tasks(spark: SparkSession) -> None:
    """Lets the session list files with at most :data:`LISTING_TASKS` tasks at a time.

    A stream lists files in every micro-batch by the settings of its session, so
    the setting stays.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(setting, str(min(int(spark.conf.get(setting)), LISTING_TASKS)))


def stream_log_lines(
    spark: SparkSession,
    pattern: str,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    line_sep: str = LINE_SEP,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of the lines of new files matching ``pattern``."""
    _list_with_few_tasks(spark)
    reader = spark.readStream.format("text").option("lineSep", line_sep).option("maxFileAge", DEFAULT_MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (source_options or {}).items():
        reader = reader.option(key, value)
    return reader.load(pattern)


def _start(writer, trigger: dict | None, query_name: str | None, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path) if path is not None else writer.start()


def start_interaction_export_stream(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    checkpoint_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    query_name: str | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the export's CSV lines for every newly arrived log file."""
    o = options
    lines_in = stream_log_lines(spark, pattern, max_files_per_trigger, source_options=source_options)
    parsed = parse_access_lines(lines_in, layout=o.layout)
    rows = tagged_interactions(
        parsed, o.click_tag, o.visit_tag, o.click_marker, o.in_time_pattern, o.out_time_pattern, o.missing
    )
    lines = render_csv_rows(rows, INTERACTION_COLUMNS, o.dialect)
    writer = (
        lines.writeStream.format("text")
        .outputMode("append")
        .option("lineSep", o.dialect.line_terminator)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger, query_name, output_dir)


def start_click_report_stream(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    view_name: str = "logs_stream",
    query_name: str | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the SQL click report's rows for every newly arrived log file."""
    lines_in = stream_log_lines(spark, pattern, max_files_per_trigger, source_options=source_options)
    parse_access_lines(lines_in).createOrReplaceTempView(view_name)
    register_format_log_time(spark)
    report = spark.sql(CLICK_REPORT_SQL.replace("FROM logs", f"FROM {view_name}"))
    writer = (
        report.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger, query_name, output_dir)


# Micro-batches between two full snapshots of the status counts.
DEFAULT_SNAPSHOT_EVERY = 50


def _latest_snapshot(spark: SparkSession, output_dir: str, before: int | None = None) -> int | None:
    try:
        snapshots = spark.read.parquet(f"{output_dir}/snapshots").select("batch_id")
    except AnalysisException:
        return None
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    return snapshots.agg(F.max("batch_id")).first()[0]


def _fold_counts(spark: SparkSession, output_dir: str, upto: int | None = None) -> DataFrame:
    """Counts as of batch ``upto`` (default: the latest): a snapshot plus later changes."""
    out = output_dir.rstrip("/")
    changes = spark.read.parquet(f"{out}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    base_id = _latest_snapshot(spark, out, before=upto)
    if base_id is not None:
        base = spark.read.parquet(f"{out}/snapshots/batch_id={base_id}").withColumn(
            "batch_id", F.lit(base_id)
        )
        changes = base.unionByName(changes.where(F.col("batch_id") > base_id))
    return changes.groupBy("verb", "response_code").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )


def _write_changed_counts(output_dir: str, snapshot_every: int | None):
    out = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            _fold_counts(batch.sparkSession, out, upto=batch_id).write.mode("overwrite").parquet(
                f"{out}/snapshots/batch_id={batch_id}"
            )

    return write


def start_status_counts_stream(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    query_name: str | None = None,
    source_options: dict[str, str] | None = None,
    snapshot_every: int | None = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep requests per method and status up to date as log files arrive.

    The output folder holds a change log (one folder per micro-batch with the
    groups that batch changed) and periodic full snapshots;
    :func:`read_status_counts` folds them into the current table.
    """
    lines_in = stream_log_lines(spark, pattern, max_files_per_trigger, source_options=source_options)
    parsed = parse_access_lines(lines_in)
    counts = count_by_verb_status(parsed)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_changed_counts(output_dir, snapshot_every))
    )
    return _start(writer, trigger, query_name)


def read_status_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts: the latest snapshot overlaid with the changes after it."""
    return _fold_counts(spark, output_dir)
