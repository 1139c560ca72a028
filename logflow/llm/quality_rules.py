"""Text quality by a sparse rule ensemble.

Shallow decision trees are grown on statistics of the labelled texts. Every
path from a root is a rule: a conjunction of bounds on statistics. A logistic
regression with an L1 penalty then weighs the rules and drops most of them.
What is left compiles into one Spark column expression, so scoring is a scan
without Python.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import UPPER, fold, labelled_texts, read_table, stored

#: Learning uses at most about so many labelled texts, chosen by the hash of their ids.
MAX_SAMPLE = 50_000
TREES, DEPTH, PENALTY = 12, 3, 0.001
SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """The statistics of the texts in ``docs``, and their names. Null counts as empty.

    The other columns stay together in the struct ``row``, out of the way of the statistics.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("nothing")]

    def share(of: str) -> Column:
        return (F.col("characters") - F.length(F.translate("text", of, ""))) / F.greatest("characters", F.lit(1))

    split = docs.select(
        F.struct(*others).alias("row"),
        text.alias("text"),
        F.length(text).alias("characters"),
        F.split(text, " ").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    n_words = F.size("words")
    statistics = {
        "characters": F.col("characters").cast("double"),
        "word_length": F.col("characters") / n_words,
        "distinct_words": F.size(F.array_distinct("words")) / n_words,
        "distinct_lines": F.size(F.array_distinct("lines")) / F.size("lines"),
        "line_length": F.col("characters") / F.size("lines"),
        "upper_case": share(UPPER),
        "digits": share("0123456789"),
        "stops": share(".,;:"),
        "exclamations": share("!?"),
        "symbols": share(SYMBOLS),
    }
    return split.select("row", *(c.alias(n) for n, c in statistics.items())), list(statistics)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The path to every node of a tree, from the description that Spark gives of it."""
    rules, path = set(), {}
    for depth, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = {d: step for d, step in path.items() if d < len(depth)}
        path[len(depth)] = (names[int(feature)], sign, float(bound))
        rules.add(tuple(path.values()))
    return rules


def _holds(rule: Rule) -> Column:
    held = F.lit(True)
    for name, sign, bound in rule:
        held = held & (F.col(name) <= bound if sign == "<=" else F.col(name) > bound)
    return held.cast("double")


class RuleEnsemble:
    """Weighted rules over text statistics."""

    def __init__(self, rules: dict[Rule, float], base: float) -> None:
        self.rules, self.base = rules, base

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``quality``, from 0 to 1, in place of the text. A column named ``quality`` is replaced."""
        statistics, _ = text_statistics(docs, text_col)
        total = F.lit(self.base)
        for rule, weight in self.rules.items():
            total = total + _holds(rule) * weight
        kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in (text_col, "quality")]
        return statistics.select(*kept, (1 / (1 + F.exp(-total))).alias("quality"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learns from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` marks (``doc_id``, ``quality`` 0 or 1).

    Uses at most about ``MAX_SAMPLE`` of them; rows without a label don't
    count. Where all labels agree, so do the scores; without labels they are 0.5.
    """
    labelled = labelled_texts(docs, labels, "quality", MAX_SAMPLE)
    statistics, names = text_statistics(labelled.select("text", F.col("quality").cast("double").alias("label")))
    sample = stored(statistics.select("row.label", *names))
    n, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble({}, math.log(((good or 0) + 0.5) / (n - (good or 0) + 0.5)))

    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=1).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble({}, math.log(good / (n - good)))
    held = sample.select("label", F.array(*map(_holds, rules)).alias("held"))
    columns = [f"rule_{i}" for i in range(len(rules))]
    held = held.select("label", *(F.col("held")[i].alias(c) for i, c in enumerate(columns)))
    held = VectorAssembler(inputCols=columns, outputCol="features").transform(held).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=40, standardization=False).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleEnsemble(weights, float(fitted.intercept))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels outside fold 0 (``held_out``).

    ``predicted`` is 1 from a score of 0.3 on, so that doubtful texts stay.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs, labels.where(fold(F.col("doc_id")) != 0))
    return model.score(docs).select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
