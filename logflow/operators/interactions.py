"""Interaction rows: who did what, when, with which browser.

An interaction is five texts: ``event_time`` (UTC), ``mobile_number``,
``user_agent``, ``url`` and ``event_tag``. The export builds them for every
identified request ("visits") and, separately, for ad clicks; the two sets are
appended without deduplication, so a click appears once in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.logtime import LOG_TIME_PATTERN, UTC_TIME_PATTERN, reformat_log_time
from logflow.functions.subscriber import MISSING, resolve_mobile_number
from logflow.operators.identity import CLICK_MARKER, is_click, loose_identity

INTERACTION_COLUMNS = ("event_time", "mobile_number", "user_agent", "url", "event_tag")

# Tag the export writes on every interaction row.
DEFAULT_TAG = "C"


def interaction_values(
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
    missing: str = MISSING,
):
    """The first four interaction columns (all but the tag) over a parsed log row."""
    return [
        reformat_log_time("date_time", in_pattern, out_pattern).alias("event_time"),
        resolve_mobile_number("msisdn", "xcall", missing).alias("mobile_number"),
        F.col("user_agent"),
        F.col("url"),
    ]


def interaction_fields(
    tag="C",
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
    missing: str = MISSING,
):
    """The five interaction columns as expressions over a parsed log row.

    ``tag`` may be a text or a column (to tag rows by branch).
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    return [*interaction_values(in_pattern, out_pattern, missing), tag_col.alias("event_tag")]


def project_interactions(
    df: DataFrame,
    tag: str = DEFAULT_TAG,
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
    missing: str = MISSING,
) -> DataFrame:
    """Interaction rows for the requests that identify a subscriber (loose rule)."""
    return df.where(loose_identity(missing=missing)).select(
        *interaction_fields(tag, in_pattern, out_pattern, missing)
    )


def click_interactions(
    df: DataFrame,
    tag: str = DEFAULT_TAG,
    marker: str = CLICK_MARKER,
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
    missing: str = MISSING,
) -> DataFrame:
    """Interaction rows of identified ad clicks.

    The click test runs on the parsed ``url`` before the projection, so it
    stays next to the identity filter and ahead of time formatting.
    """
    return project_interactions(
        df.where(is_click("url", marker)), tag, in_pattern, out_pattern, missing
    )


def union_clicks_visits(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Clicks followed by visits, every duplicate kept (``UNION ALL``)."""
    return clicks.unionByName(visits)


def tagged_interactions(
    df: DataFrame,
    click_tag: str = DEFAULT_TAG,
    visit_tag: str = DEFAULT_TAG,
    marker: str = CLICK_MARKER,
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
    missing: str = MISSING,
) -> DataFrame:
    """Clicks and visits of one parsed input from a single scan.

    Equal as a multiset to ``union_clicks_visits(click_interactions(df),
    project_interactions(df))``, but the input is read and parsed once: each
    identified row is exploded into its branches (``0`` click, ``1`` visit),
    one branch for a plain visit and two for a click. The ``branch`` column is
    kept so a writer can put clicks first.
    """
    branches = F.when(is_click("url", marker), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(1))
    )
    # Values are computed in their own step before the explode: in the same
    # select Spark would evaluate them after it, once per branch.
    valued = df.where(loose_identity(missing=missing)).select(
        *interaction_values(in_pattern, out_pattern, missing), branches.alias("_branches")
    )
    exploded = valued.select(*INTERACTION_COLUMNS[:4], F.explode("_branches").alias("branch"))
    tag = F.when(F.col("branch") == 0, F.lit(click_tag)).otherwise(F.lit(visit_tag))
    return exploded.select("branch", *INTERACTION_COLUMNS[:4], tag.alias("event_tag"))
