"""Which banners are shown and clicked, and how subscribers' requests form visits.

Banner and zone travel in the request target, among its query parameters
(``?bannerid=7&zoneid=2``) or in a click's own list (``__bannerid=7__zoneid=2``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.identity import CLICK_MARKER, is_click, loose_identity

# Text in a request target that marks an impression.
IMPRESSION_MARKER = "lg.php"


def url_parameter(url: Column, name: str) -> Column:
    """The first value of a parameter in a request target; null if it is missing or empty."""
    value = F.regexp_extract(url, rf"(?s)(?:[?&]|__){re.escape(name)}=(.*?)(?:&|__|\z)", 1)
    return F.when(value != "", value)


def _utc_day() -> Column:
    return F.substring(log_time_utc("date_time").cast("string"), 1, 10)


def banner_click_report(df: DataFrame) -> DataFrame:
    """Identified ad clicks and their distinct subscribers per banner, zone and UTC day.

    Clicks without a banner, a zone or a readable time are counted under null.
    Clicks are counted per subscriber first, so a very active one costs one
    row per map task.
    """
    keys = ["banner_id", "zone_id", "day"]
    clicks = df.where(loose_identity() & is_click()).select(
        url_parameter(F.col("url"), "bannerid").alias("banner_id"),
        url_parameter(F.col("url"), "zoneid").alias("zone_id"),
        _utc_day().alias("day"),
        resolve_mobile_number("msisdn", "xcall").alias("number"),
    )
    per_number = clicks.groupBy(*keys, "number").agg(F.count("*").alias("n"))
    return per_number.groupBy(*keys).agg(F.sum("n").alias("clicks"), F.count("number").alias("subscribers"))


def banner_click_through(df: DataFrame) -> DataFrame:
    """Impressions against clicks per banner and UTC day, over all parsed requests.

    The rate is null where a banner has clicks but no impression that day.
    """
    shown, clicked = F.col("url").contains(IMPRESSION_MARKER), F.col("url").contains(CLICK_MARKER)
    counts = (
        df.where(shown | clicked)
        .select(
            url_parameter(F.col("url"), "bannerid").alias("banner_id"),
            _utc_day().alias("day"),
            shown.cast("long").alias("shown"),
            clicked.cast("long").alias("clicked"),
        )
        .groupBy("banner_id", "day")
        .agg(F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicks"))
    )
    rate = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    return counts.withColumn("click_through_rate", rate)


def _merged(visits: DataFrame, keys: list[str], idle_seconds: int) -> DataFrame:
    """Visits of the same ``keys`` with at most ``idle_seconds`` between them made one."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    idle = F.timestamp_diff("SECOND", F.lag("end").over(in_order), F.col("start"))
    begun = visits.withColumn("begins", F.when(idle <= idle_seconds, 0).otherwise(1))
    return (
        begun.withColumn("visit", F.sum("begins").over(in_order))
        .groupBy(*keys, "visit")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("requests").alias("requests"),
            F.sum("clicks").alias("clicks"),
        )
    )


def subscriber_sessions(df: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Each identified subscriber's requests as visits, separated by more than ``idle_seconds``.

    Requests without a readable time are left out. They are first counted per
    second, then joined to visits within each day, and the days' visits are
    joined last, so that no task sorts all requests of a busy subscriber.
    """
    requests = df.where(loose_identity()).select(
        resolve_mobile_number("msisdn", "xcall").alias("mobile_number"),
        log_time_utc("date_time").alias("start"),
        F.coalesce(is_click(), F.lit(False)).cast("long").alias("click"),
    )
    seconds = (
        requests.where(F.col("start").isNotNull())
        .groupBy("mobile_number", "start")
        .agg(F.count("*").alias("requests"), F.sum("click").alias("clicks"))
        .withColumn("end", F.col("start"))
        .withColumn("day", F.substring(F.col("start").cast("string"), 1, 10))
    )
    visits = _merged(_merged(seconds, ["mobile_number", "day"], idle_seconds), ["mobile_number"], idle_seconds)
    return visits.select(
        "mobile_number",
        F.col("start").cast("string").alias("session_start"),
        F.col("end").cast("string").alias("session_end"),
        "requests",
        "clicks",
    )
