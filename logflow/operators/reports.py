"""Traffic reports over parsed logs: requests per method and status.

The count is map-side combined (partial aggregation before the shuffle), so a
hot group such as ``GET 200`` costs one row per map task on the wire, however
many requests it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import MISSING, resolve_mobile_number
from logflow.operators.identity import CLICK_MARKER, is_click, loose_identity

STATUS_COLUMNS = ("verb", "response_code", "requests")


def count_by_verb_status(df: DataFrame) -> DataFrame:
    """Requests per (verb, response_code), skipping rows without a method.

    ``requests`` counts the rows with a status, so a group whose status is
    null shows 0.
    """
    return (
        df.where(F.col("verb").isNotNull())
        .groupBy("verb", "response_code")
        .agg(F.count("response_code").alias("requests"))
    )


def order_by_verb(df: DataFrame) -> DataFrame:
    """Rows in ascending method order (by character code); status breaks ties.

    A global sort, range-partitioned by Spark; the input is an aggregate, so
    it is small next to the logs it summarizes.
    """
    return df.orderBy(F.col("verb").asc_nulls_first(), F.col("response_code").asc_nulls_first())


def verb_status_report(df: DataFrame) -> DataFrame:
    """Counts per method and status, ordered by method."""
    return order_by_verb(count_by_verb_status(df))


def preview_rows(df: DataFrame, n: int = 1, repeatable: bool = False) -> DataFrame:
    """The first ``n`` rows of a result, for inspection instead of printing all of it.

    With ``repeatable`` the rows are the smallest ``n`` in the order of all
    columns (a top-k, not a full sort); otherwise whichever rows come first.
    """
    if repeatable:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
    return df.limit(n)


SUBSCRIBER_CLICK_COLUMNS = ("mobile_number", "clicks", "first_click", "last_click")


def subscriber_click_summary(
    df: DataFrame, marker: str = CLICK_MARKER, missing: str = MISSING
) -> DataFrame:
    """Ad clicks per subscriber: how many, and the first and last click time (UTC).

    Over parsed logs: identified requests (loose rule) whose target is a
    click, grouped by the resolved subscriber number (a null number is its own
    group). Times are compared as UTC timestamps and printed after the
    aggregate, so the aggregate stays hash-based and map-side combined: a
    subscriber with a large share of all clicks (a monitoring handset) costs
    one row per map task on the wire. Unreadable times are left out of first
    and last but the click is counted.
    """
    clicks = df.where(loose_identity(missing=missing) & is_click("url", marker)).select(
        resolve_mobile_number("msisdn", "xcall", missing).alias("mobile_number"),
        log_time_utc("date_time").alias("ts"),
    )
    summary = clicks.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return summary.select(
        "mobile_number",
        "clicks",
        F.col("first").cast("string").alias("first_click"),
        F.col("last").cast("string").alias("last_click"),
    )


HOURLY_CLICK_COLUMNS = ("hour", "clicks", "subscribers")


def hourly_clicks(df: DataFrame, marker: str = CLICK_MARKER, missing: str = MISSING) -> DataFrame:
    """Identified ad clicks per UTC hour, and how many distinct subscribers made them.

    ``hour`` is the start of the hour, ``yyyy-MM-dd HH:00:00`` (null for
    clicks whose time cannot be read). ``subscribers`` counts distinct
    non-null subscriber numbers exactly, with two hash aggregations (per hour
    and number, then per hour), so one very active subscriber is combined
    map-side and no set of numbers is ever gathered in one place.
    """
    # The hour is cut from the UTC text: date_trunc would go through the
    # session zone.
    utc_text = log_time_utc("date_time").cast("string")
    clicks = df.where(loose_identity(missing=missing) & is_click("url", marker)).select(
        F.concat(F.substring(utc_text, 1, 13), F.lit(":00:00")).alias("_hour"),
        resolve_mobile_number("msisdn", "xcall", missing).alias("_number"),
    )
    per_number = clicks.groupBy("_hour", "_number").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = per_number.groupBy("_hour").agg(
        F.sum("_n").alias("clicks"), F.count("_number").alias("subscribers")
    )
    return per_hour.select(F.col("_hour").alias("hour"), "clicks", "subscribers")
