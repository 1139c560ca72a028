"""How many subscribers banners reach and how many come back, and how hosts and addresses behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.banners import IMPRESSION_MARKER, url_parameter
from logflow.operators.identity import loose_identity

# Precision of the stored subscriber sketches: a standard error of about 0.8%.
SKETCH_BITS = 14
# Size of the response size sketches: ranks are off by about 0.1%.
QUANTILE_SIZE = 4000


def banner_day_sketches(df: DataFrame) -> DataFrame:
    """A mergeable summary of the subscribers that saw each banner on each UTC day: ``banner_id``, ``day``, ``sketch``.

    Store these rows and give them to :func:`subscriber_reach` or
    :func:`weekly_reach`, which need no logs.
    """
    shown = df.where(loose_identity() & F.col("url").contains(IMPRESSION_MARKER)).select(
        url_parameter(F.col("url"), "bannerid").alias("banner_id"),
        log_time_utc("date_time").cast("date").alias("day"),
        resolve_mobile_number("msisdn", "xcall").alias("number"),
    )
    return shown.where("day is not null").groupBy("banner_id", "day").agg(F.hll_sketch_agg("number", SKETCH_BITS).alias("sketch"))


def subscriber_reach(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """How many different subscribers saw each banner from ``first_day`` to ``last_day``: ``banner_id``, ``reach``."""
    within = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return within.groupBy("banner_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("reach"))


def weekly_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """The reach over the ``days`` days up to each day with an impression: ``banner_id``, ``last_day``, ``reach``."""
    spread = sketches.select("banner_id", "day", "sketch", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    return (
        spread.groupBy("banner_id", F.date_add("day", F.col("later")).alias("last_day"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("reach"), F.min("later").alias("nearest"))
        .where("nearest = 0")
        .select("banner_id", F.col("last_day").cast("string").alias("last_day"), "reach")
    )


def subscriber_retention(df: DataFrame) -> DataFrame:
    """How many subscribers of each first week were active in each later week, also as a share of all of them.

    Weeks begin on Monday, UTC. Requests without a readable time don't count.
    """
    active = (
        df.where(loose_identity())
        .select(
            resolve_mobile_number("msisdn", "xcall").alias("number"),
            F.date_trunc("week", log_time_utc("date_time")).cast("date").alias("active_week"),
        )
        .where("active_week is not null")
        .distinct()
    )
    first = F.min("active_week").over(Window.partitionBy("number"))
    counts = active.withColumn("first_week", first).groupBy("first_week", "active_week").agg(F.count("*").alias("subscribers"))
    everyone = F.max("subscribers").over(Window.partitionBy("first_week"))  # all are active in their first week
    return counts.select("first_week", "active_week", "subscribers", (F.col("subscribers") / everyone).alias("share"))


def address_request_peaks(df: DataFrame, span: int = 60) -> DataFrame:
    """Each client address with its requests and the busiest ``span`` seconds: how many, and when they begin.

    Requests are counted per second and dealt out by hour, each hour with the
    seconds that spans begun in it can still reach, so that no task holds all
    requests of a busy address. ``span`` is at most an hour.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (
        df.select("remote_addr", F.timestamp_diff("SECOND", epoch, log_time_utc("date_time")).alias("second"))
        .where("second is not null")
        .groupBy("remote_addr", "second")
        .agg(F.count("*").alias("n"))
    )
    hour = F.floor(F.col("second") / 3600)
    reached = F.floor((F.col("second") - (span - 1)) / 3600)
    dealt = seconds.select("*", F.explode(F.array_distinct(F.array(hour, reached))).alias("hour"))
    ahead = Window.partitionBy("remote_addr", "hour").orderBy("second").rangeBetween(0, span - 1)
    spans = dealt.withColumn("peak", F.sum("n").over(ahead)).where(F.col("hour") == hour)
    best = F.max(F.struct("peak", (-F.col("second")).alias("before")))
    peaks = spans.groupBy("remote_addr").agg(F.sum("n").alias("requests"), best.alias("best"))
    start = F.timestamp_add("SECOND", -F.col("best.before"), epoch).cast("string")
    return peaks.select("remote_addr", "requests", F.col("best.peak").alias("peak_requests"), start.alias("peak_start"))


def response_size_percentiles(df: DataFrame, by: str = "host") -> DataFrame:
    """The number of responses and the 50th, 90th and 99th percentile of their sizes, for each value of ``by``.

    Sizes that are not a number are left out. The percentiles come from
    mergeable sketches, so nothing is sorted and no task holds all sizes.
    """
    sizes = df.where(F.col("bytes_sent").rlike("^[0-9]{1,18}$")).select(by, F.col("bytes_sent").cast("long").alias("size"))
    sketches = sizes.groupBy(by).agg(F.count("*").alias("responses"), F.kll_sketch_agg_bigint("size", F.lit(QUANTILE_SIZE)).alias("sketch"))
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.select(
        by, "responses", *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items())
    )
