"""Who visits and how: numbers that belong to one subscriber, and the pages that visits follow."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.components import components
from logflow.operators.identity import loose_identity
from logflow.sources.staging import stored


def subscriber_identities(df: DataFrame) -> DataFrame:
    """Every subscriber number with the smallest number of the same subscriber: ``mobile_number``, ``subscriber_id``.

    Main and fallback number of one request belong together, and so do numbers
    connected through any chain of requests. Only values of the digits 0-9
    are numbers; they are compared as text.
    """

    def number(name: str):
        return F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name))

    pairs = stored(df.select(number("msisdn").alias("a"), number("xcall").alias("b")).distinct())
    numbers = pairs.select("a").union(pairs.select("b")).where("a IS NOT NULL").distinct()
    linked = components(pairs.where("a <> b"))
    return numbers.join(linked, F.col("a") == F.col("id"), "left").select(
        F.col("a").alias("mobile_number"), F.coalesce("component", "a").alias("subscriber_id")
    )


def visit_requests(df: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """The distinct requests of each visit: ``mobile_number``, ``session_start``, ``time`` and ``page``.

    A page is a URL up to its first ``?``, null where there is no URL. Visits
    are found as in :func:`subscriber_sessions`: within each day first, then
    the days' visits are joined.
    """
    requests = (
        df.where(loose_identity())
        .select(
            resolve_mobile_number("msisdn", "xcall").alias("mobile_number"),
            log_time_utc("date_time").alias("time"),
            F.substring_index("url", "?", 1).alias("page"),
        )
        .where("time IS NOT NULL")
        .distinct()
        .withColumn("day", F.substring(F.col("time").cast("string"), 1, 10))
    )

    def begins(earlier, start: str, window) -> Column:
        return F.when(F.timestamp_diff("SECOND", F.lag(earlier).over(window), F.col(start)) <= idle_seconds, 0).otherwise(1)

    in_day = Window.partitionBy("mobile_number", "day").orderBy("time", "page")
    requests = stored(
        requests.withColumn("begins", begins("time", "time", in_day)).withColumn("part", F.sum("begins").over(in_day)).drop("begins")
    )
    keys = ["mobile_number", "day", "part"]
    in_order = Window.partitionBy("mobile_number").orderBy("start")
    parts = (
        requests.groupBy(*keys)
        .agg(F.min("time").alias("start"), F.max("time").alias("end"))
        .withColumn("begins", begins("end", "start", in_order))
        .withColumn("session_start", F.max(F.when(F.col("begins") == 1, F.col("start"))).over(in_order))
    )
    return requests.join(parts.select(*keys, "session_start"), keys).select("mobile_number", "session_start", "time", "page")


def frequent_request_paths(df: DataFrame, least_share: str = "0.01", idle_seconds: int = 1800) -> DataFrame:
    """The sequences of pages that at least ``least_share`` of all visits follow: ``pages``, ``visits``, ``share``.

    A visit follows a path if it requests these pages one after the other, each
    at a later second; other requests may lie between. Paths grow by one page at
    a time. For each visit only the earliest time at which it completes a path
    is kept, since whatever follows a later completion follows that one too.
    """
    requests = visit_requests(df, idle_seconds).withColumn("visit", F.struct("mobile_number", "session_start"))
    requests = stored(requests.select("visit", "time", "page"))
    total = requests.select("visit").distinct().count()
    least = Decimal(least_share) * total
    counts = F.count("*").alias("visits")

    def frequent(reached: DataFrame) -> DataFrame:
        return stored(reached.groupBy("pages").agg(counts).where(F.col("visits") >= F.lit(least)))

    reached = stored(
        requests.where("page IS NOT NULL").groupBy("visit", F.array("page").alias("pages")).agg(F.min("time").alias("reached"))
    )
    found = level = frequent(reached)
    steps = stored(requests.join(level.select(F.col("pages")[0].alias("page")), "page"))
    while not level.isEmpty():
        reached = reached.join(level.select("pages"), "pages")
        longer = steps.join(reached, "visit").where("time > reached")
        reached = stored(
            longer.groupBy("visit", "pages", "page")
            .agg(F.min("time").alias("reached"))
            .select("visit", F.concat("pages", F.array("page")).alias("pages"), "reached")
        )
        level = frequent(reached)
        found = found.union(level)
    return found.select("pages", "visits", (F.col("visits") / F.lit(total)).alias("share"))
