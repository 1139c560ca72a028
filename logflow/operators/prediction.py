"""How likely a subscriber is to click the banner just shown, learned from earlier days."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.banners import IMPRESSION_MARKER, url_parameter
from logflow.operators.identity import is_click, loose_identity
from logflow.sources.staging import stored

#: What tells impressions apart: who saw the banner, and which banner it was.
FEATURES = ("mobile_number", "banner_id")
#: A subscriber's or banner's own share of clicks counts as much as everyone's after so many impressions.
PRIOR_IMPRESSIONS = 20


def impression_outcomes(df: DataFrame, keep: list[str], window_seconds: int = 86_400) -> DataFrame:
    """Impressions by subscriber, banner and second, with the first click that followed in time.

    Columns: ``mobile_number``, ``banner_id``, ``time`` and ``day`` (UTC),
    ``impressions``, ``click_time`` (null if none came within
    ``window_seconds``, a day at most) and ``lines``, the ``keep`` columns of
    each impression. A click without a banner or number belongs to no impression.

    Clicks are looked up among the seconds of the same day and in a table with
    the first click of each next day, so no task holds more than a day of one
    subscriber and banner.
    """
    if not 0 <= window_seconds <= 86_400:
        raise ValueError("the window can't be longer than a day")
    shown = F.coalesce(F.col("url").contains(IMPRESSION_MARKER), F.lit(False))
    clicked = F.coalesce(is_click(), F.lit(False))
    key = list(FEATURES)
    seconds = (
        df.where(loose_identity() & (shown | clicked))
        .select(
            resolve_mobile_number("msisdn", "xcall").alias("mobile_number"),
            url_parameter(F.col("url"), "bannerid").alias("banner_id"),
            log_time_utc("date_time").alias("time"),
            F.when(shown, F.struct(*keep)).alias("line"),
            clicked.alias("clicked"),
        )
        .where("time IS NOT NULL")
        .groupBy(*key, "time")
        .agg(F.collect_list("line").alias("lines"), F.max("clicked").alias("clicked"))
        .withColumn("day", F.to_date("time"))
        .withColumn("own_click", F.expr("CASE WHEN clicked AND mobile_number IS NOT NULL AND banner_id IS NOT NULL THEN time END"))
    )
    from_here = Window.partitionBy(*key, "day").orderBy("time").rowsBetween(0, Window.unboundedFollowing)
    next_days = seconds.groupBy(*key, "day").agg(F.min("own_click").alias("next_day")).where("next_day IS NOT NULL")
    click = F.coalesce("same_day", "next_day")
    return (
        seconds.withColumn("same_day", F.first("own_click", ignorenulls=True).over(from_here))
        .where(F.size("lines") > 0)
        .join(next_days.withColumn("day", F.date_sub("day", 1)), [*key, "day"], "left")
        .withColumn("click_time", F.when(F.timestamp_diff("SECOND", F.col("time"), click) <= window_seconds, click))
        .select(*key, "time", "day", F.size("lines").cast("long").alias("impressions"), "click_time", "lines")
    )


def _evidence(clicks: Column, impressions: Column, share: float) -> Column:
    """How far a share of clicks lies from everyone's, in log odds; 0 without impressions."""
    rate = (clicks + PRIOR_IMPRESSIONS * share) / (impressions + PRIOR_IMPRESSIONS)
    return F.coalesce(F.log(rate / (1 - rate)) - math.log(share / (1 - share)), F.lit(0.0))


def _fit(days: DataFrame, totals: dict[str, DataFrame], share: float) -> tuple[float, list[float]]:
    """Intercept and weights of the evidence, where each day is judged by the other days alone."""
    rows = days
    for name in FEATURES:
        own_day = days.groupBy(name, "day").agg(F.sum("clicks").alias("c"), F.sum("impressions").alias("n"))
        others = own_day.join(totals[name], name).select(
            name, "day", _evidence(F.col("all_clicks") - F.col("c"), F.col("all_impressions") - F.col("n"), share).alias(f"{name}_evidence")
        )
        rows = rows.join(others, [name, "day"])
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("impressions") - F.col("clicks")).cast("double").alias("weight")),
    )
    evidence = F.array(*(f"{name}_evidence" for name in FEATURES)).alias("evidence")
    rows = stored(rows.select(evidence, F.inline(outcomes)).where("weight > 0"))
    features = array_to_vector("evidence").alias("features")
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, standardization=False, lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    )
    model = regression.fit(rows.select(features, "label", "weight"))
    return model.intercept, model.coefficients.toArray().tolist()


def click_predictions(df: DataFrame, day: dt.date, keep: list[str]) -> DataFrame:
    """Every impression from ``day`` (UTC) on: the ``keep`` columns, ``clicked`` and ``click_probability``.

    ``clicked`` tells whether the subscriber clicked the same banner within a
    day. The probability rests on earlier days alone: on the subscriber's and the
    banner's own shares of clicked impressions, each drawn towards everyone's
    while there are few, and weighted by a logistic regression that judges each
    earlier day by the others. Without any earlier click, or with nothing but
    clicks, it is everyone's share, drawn towards one half.
    """
    start = F.lit(day).cast("timestamp_ntz")
    outcomes = stored(impression_outcomes(df, keep))
    days = stored(
        outcomes.where(F.col("time") < start)
        .withColumns({name: F.coalesce(name, F.lit("")) for name in FEATURES})
        .groupBy(*FEATURES, "day")
        .agg(F.sum("impressions").alias("impressions"), F.sum(F.when(F.col("click_time") < start, F.col("impressions")).otherwise(0)).alias("clicks"))
    )
    impressions, clicks = days.agg(F.coalesce(F.sum("impressions"), F.lit(0)), F.coalesce(F.sum("clicks"), F.lit(0))).first()
    rows = outcomes.where(F.col("time") >= start)
    if 0 < clicks < impressions:
        share = clicks / impressions
        totals = {
            name: days.groupBy(name).agg(F.sum("clicks").alias("all_clicks"), F.sum("impressions").alias("all_impressions"))
            for name in FEATURES
        }
        intercept, weights = _fit(days, totals, share)
        odds = F.lit(intercept)
        for name, weight in zip(FEATURES, weights):
            found = totals[name].select(
                F.col(name).alias(f"{name}_known"), _evidence(F.col("all_clicks"), F.col("all_impressions"), share).alias(f"{name}_evidence")
            )
            rows = rows.join(found, F.coalesce(name, F.lit("")) == F.col(f"{name}_known"), "left")
            odds = odds + weight * F.coalesce(f"{name}_evidence", F.lit(0.0))
        probability = 1 / (1 + F.exp(-odds))
    else:
        probability = F.lit((clicks + 0.5) / (impressions + 1))
    return rows.select(
        F.col("click_time").isNotNull().alias("clicked"), probability.alias("click_probability"), F.inline("lines")
    ).select(*keep, "clicked", "click_probability")
