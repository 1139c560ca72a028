"""Which impression led to each ad click, and which banners to show a subscriber next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import log_time_utc
from logflow.functions.subscriber import resolve_mobile_number
from logflow.operators.banners import IMPRESSION_MARKER, url_parameter
from logflow.operators.identity import is_click, loose_identity
from logflow.sources.staging import stored


def click_impressions(df: DataFrame) -> DataFrame:
    """Each identified ad click with the latest impression of its banner to the same subscriber.

    An impression in the click's own second counts, however old ones do too.
    ``impression_time`` and ``seconds_to_click`` are null where none fits and
    where the click has no banner or no readable time. Repeated clicks stay.

    Requests are first counted per second. The latest impression is then looked
    up within each day, and before the click's day in a table with one row a
    day, so no task holds more than a day of one subscriber and banner.
    """
    key = ["mobile_number", "banner_id"]
    shown = F.coalesce(F.col("url").contains(IMPRESSION_MARKER), F.lit(False))
    clicked = F.coalesce(is_click(), F.lit(False))
    seconds = (
        df.where(loose_identity() & (shown | clicked))
        .select(
            resolve_mobile_number("msisdn", "xcall").alias("mobile_number"),
            url_parameter(F.col("url"), "bannerid").alias("banner_id"),
            log_time_utc("date_time").alias("time"),
            shown.alias("shown"),
            clicked.cast("long").alias("clicked"),
        )
        .groupBy(*key, "time")
        .agg(F.sum("clicked").alias("clicks"), F.max("shown").alias("shown"))
        .withColumn("day", F.substring(F.col("time").cast("string"), 1, 10))
    )
    whole = F.col("mobile_number").isNotNull() & F.col("banner_id").isNotNull() & F.col("time").isNotNull()
    impression = F.when(F.col("shown"), F.col("time"))
    so_far = Window.partitionBy(*key, "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    matched = seconds.where(whole).withColumn("same_day", F.last(impression, ignorenulls=True).over(so_far))

    days = seconds.where(whole).groupBy(*key, "day").agg(F.max(impression).alias("latest"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "day", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    matched = matched.where("clicks > 0").join(days, [*key, "day"])
    found = matched.select(*key, "time", "clicks", F.coalesce("same_day", "before").alias("impression"))
    unmatched = seconds.where(~whole & (F.col("clicks") > 0))
    unmatched = unmatched.select(*key, "time", "clicks", F.lit(None).cast("timestamp_ntz").alias("impression"))
    rows = found.union(unmatched).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("clicks"))))
    return rows.select(
        F.col("time").cast("string").alias("event_time"),
        *key,
        F.col("impression").cast("string").alias("impression_time"),
        F.timestamp_diff("SECOND", F.col("impression"), F.col("time")).alias("seconds_to_click"),
    )


#: About so many clicked banners, and so many pairs of banners, are scored by one task.
CLICKS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 500_000

#: Scores and their parts are held in memory for about so many numbers at a time.
_NUMBERS_AT_ONCE = 4_000_000


def _one_of(n: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n).cast("long"))


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _best_banners(k: int):
    """Scores a table of sets of banners against a table of pairs; returns each set's best ``k`` banners.

    Parts of a score are added up in one array for a few sets at a time, with a
    column for each banner in the order of ``banner_id``.
    """

    def best(sets: pa.Table, pairs: pa.Table) -> pa.Table:
        banners = pc.unique(pairs["banner_id"])
        banners = banners.take(pc.sort_indices(banners))
        firsts = pc.unique(pairs["one"])
        row = pc.index_in(pairs["one"], firsts).to_numpy()
        order = np.argsort(row, kind="stable")
        column = pc.index_in(pairs["banner_id"], banners).to_numpy()[order]
        n = pairs["n"].to_numpy()[order]
        begins = np.searchsorted(row[order], np.arange(len(firsts) + 1))

        lists = sets["own"].combine_chunks()
        who = pc.list_parent_indices(lists).to_numpy()
        clicked = pc.list_flatten(lists)
        first = pc.fill_null(pc.index_in(clicked, firsts), -1).to_numpy(zero_copy_only=False)
        own = pc.fill_null(pc.index_in(clicked, banners), -1).to_numpy(zero_copy_only=False)
        parts = np.where(first >= 0, np.diff(begins, append=begins[-1])[first], 0)
        size = len(banners)
        cost = np.cumsum(np.bincount(who, parts, len(lists)) + size)
        found = []
        at = 0
        while size and at < len(lists):
            until = max(at + 1, int(np.searchsorted(cost, (cost[at - 1] if at else 0) + _NUMBERS_AT_ONCE, "right")))
            a, b = np.searchsorted(who, [at, until])
            count = parts[a:b]
            place = np.arange(count.sum()) + np.repeat(begins[first[a:b]] - np.cumsum(count) + count, count)
            cell = np.repeat((who[a:b] - at) * size, count) + column[place]
            score = np.bincount(cell, n[place], (until - at) * size).astype("int64").reshape(-1, size)
            left_out = own[a:b] >= 0
            score[who[a:b][left_out] - at, own[a:b][left_out]] = 0
            # Equal scores go by column, so the last place that counts is never in doubt.
            ranked = np.where(score > 0, score * size + (size - 1 - np.arange(size)), -1)
            top = np.argpartition(-ranked, min(k, size) - 1, axis=1)[:, :k]
            at_row, at_top = np.nonzero(np.take_along_axis(score, top, 1))
            chosen = top[at_row, at_top]
            found.append((at_row + at, chosen, score[at_row, chosen]))
            at = until
        nothing = np.zeros(0, "int64")
        rows, columns, scores = (np.concatenate(x) for x in zip((nothing, nothing, nothing), *found))
        return pa.table({"set_id": sets["set_id"].take(rows), "banner_id": banners.take(columns), "score": scores})

    return best


def banner_recommendations(df: DataFrame, k: int = 10) -> DataFrame:
    """For each subscriber the ``k`` banners most clicked together with those they clicked, best first.

    A banner's ``score`` adds up, over the subscriber's own banners, how many
    subscribers clicked both. Banners that the subscriber has clicked, or with a
    score of 0, are left out; equal scores go by ``banner_id``.

    Subscribers with the same banners get the same result, so the work is done
    once for each set of banners, and a set is no larger than the catalogue.

    Nearly every subscriber has a score for nearly every banner, far more than
    the logs have lines. So scores are never shuffled: sets are dealt into groups
    and banners into blocks, a task scores one group against one block, and only
    its best ``k`` banners of each set go on.
    """
    clicks = df.where(loose_identity() & is_click()).select(
        resolve_mobile_number("msisdn", "xcall").alias("mobile_number"),
        url_parameter(F.col("url"), "bannerid").alias("banner_id"),
    )
    clicks = clicks.where(F.col("banner_id").isNotNull() & F.col("mobile_number").isNotNull()).distinct()
    people = stored(clicks.groupBy("mobile_number").agg(F.array_sort(F.collect_set("banner_id")).alias("own")))
    sets = people.groupBy("own").agg(F.count("*").alias("people"), F.min("mobile_number").alias("set_id"))
    sets = stored(sets)
    both = sets.select("people", "own", F.explode("own").alias("one")).select("people", "one", F.explode("own").alias("banner_id"))
    together = stored(both.where(F.col("one") != F.col("banner_id")).groupBy("one", "banner_id").agg(F.sum("people").alias("n")))

    groups = 1 + (sets.agg(F.sum(F.size("own"))).first()[0] or 0) // CLICKS_AT_ONCE
    blocks = 1 + together.count() // PAIRS_AT_ONCE
    dealt = sets.select("set_id", "own", _one_of(groups, "set_id").alias("group"), _each_of(blocks).alias("block"))
    pairs = together.select("*", _one_of(blocks, "banner_id").alias("block"), _each_of(groups).alias("group"))
    scores = (
        dealt.groupBy("group", "block")
        .cogroup(pairs.groupBy("group", "block"))
        .applyInArrow(_best_banners(k), "set_id string, banner_id string, score long")
    )
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "banner_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    same = people.join(sets.select("own", "set_id"), "own").select("mobile_number", "set_id")
    return same.join(top, "set_id").select("mobile_number", "rank", "banner_id", "score")
