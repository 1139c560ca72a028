"""Languages of texts, word by word: known words first, then ever shorter character n-grams.

For every language the model keeps how often its common words occur. A word
that is not among them is judged by its longest character n-grams that are
known in any language: those of five characters, else of four, down to one. A
text is in the language under which its words are likeliest.

The tables are of bounded size, so scoring is one pass over the texts, with no
shuffle. Each task remembers the words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_table, stored
from .hashing import slices

#: Learning uses at most about so many texts of each language, chosen by the hash of their ids.
MAX_TEXTS = 10_000
#: The model keeps at most so many words, and so many n-grams of each length: the most frequent of any language.
MAX_WORDS, MAX_GRAMS, LONGEST = 100_000, 50_000, 5
#: Occurrences that every word and n-gram has in every language beside those counted.
SMOOTHING = 0.1
UNKNOWN = "und"
#: A task remembers at most about so many words; the memory is emptied when it is full.
_MAX_MET = 500_000
_BYTES_AT_ONCE = 4_000_000
_WORD = re.compile(r"[^\W\d_]+")


def _marked(word: Column) -> Column:
    """A word between the marks that n-grams see at its ends."""
    return F.concat(F.lit("^"), word, F.lit("$"))


def _most_frequent(counts: DataFrame, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The ``key`` column's most frequent values, and the log of their smoothed share in each language."""
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    total = np.array([totals.get(lang, 0) for lang in languages], float)
    share = F.lit(0.0)
    sums = []
    for i, lang in enumerate(languages):
        sums.append(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}"))
        share = F.greatest(share, F.col(f"n{i}") / max(total[i], 1.0))
    top = counts.groupBy("key").agg(*sums).orderBy(share.desc(), "key").limit(most).toArrow()
    n = np.stack([top[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1).reshape(-1, len(languages))
    logs = np.log((n + SMOOTHING) / (total + SMOOTHING * (len(n) + 1)))
    return top["key"].to_pylist(), logs


class LanguageModel:
    """Log frequencies of words and n-grams by language; ``predict`` names the language of texts."""

    def __init__(self, languages: list[str], tables: list[tuple[list[str], np.ndarray]]) -> None:
        self.languages = languages
        self.logs = np.concatenate([logs for _, logs in tables]).astype(np.float32) if tables else np.empty((0, 0))
        self.words = dict(zip(tables[0][0], range(len(tables[0][0])))) if tables else {}
        self.grams: dict[str, int] = {}
        at = len(self.words)
        for keys, _ in tables[1:]:
            self.grams.update(zip(keys, range(at, at + len(keys))))
            at += len(keys)

    def word_logs(self, word: str) -> np.ndarray:
        """How likely a word is in each language: its own log frequency, else the mean of its longest known n-grams'."""
        if word in self.words:
            return self.logs[self.words[word]]
        marked = f"^{word}$"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            known = [self.grams[g] for g in (marked[i : i + n] for i in range(len(marked) - n + 1)) if g in self.grams]
            if known:
                return self.logs[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score``, from 0 to 1, in place of the text column.

        The score is the language's probability by Bayes' rule, with all
        languages equally likely at first and words that count less the more
        there are, since they depend on each other. A text that is null or has
        no letter is ``und`` with score 0, and so is every text if no language
        was learned. Of equally likely languages, the first by name wins.
        Columns named like the new ones are replaced.
        """
        model, new = self, ["lang_pred", "score"]
        kept = [c for c in docs.columns if c not in (text_col, *new)]
        has_letter = F.col(text_col).rlike(r"\p{L}")

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            met: dict[str, int] = {}
            rows = np.zeros((1024, len(model.languages)), np.float32)
            for batch in slices(batches, _BYTES_AT_ONCE, text_col):
                found = []
                for text in batch[text_col].to_pylist():
                    if text is None or not model.languages:
                        found.append((UNKNOWN, 0.0))
                        continue
                    words = _WORD.findall(text.lower())
                    places = list(map(met.get, words))
                    if None in places:
                        for word in set(words):
                            if word not in met:
                                if len(met) == len(rows):
                                    rows = np.concatenate([rows, np.zeros_like(rows)])
                                rows[len(met)] = model.word_logs(word)
                                met[word] = len(met)
                        places = list(map(met.get, words))
                    total = rows[places].sum(axis=0, dtype=np.float64) / max(len(words), 1) ** 0.5
                    chance = np.exp(total - total.max())
                    best = int(chance.argmax())
                    found.append((model.languages[best], float(chance[best] / chance.sum())))
                    if len(met) > _MAX_MET:
                        met.clear()
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.array(langs), pa.array(scores)], [*kept, *new]
                )

        texts = docs.select(*(F.col(f"`{c}`") for c in kept), F.when(has_letter, F.col(text_col)).alias(text_col))
        schema = texts.drop(text_col).schema.add("lang_pred", "string").add("score", "double")
        return texts.mapInArrow(predict, schema)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns from texts with a language: ``doc_id``, ``text``, ``lang``.

    Uses at most about ``MAX_TEXTS`` of each language. Rows without a
    language or text don't count.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    languages = sorted(sizes)
    limit = F.lit(0)
    for lang, size in sizes.items():
        limit = F.when(F.col("lang") == lang, int(min(1.0, MAX_TEXTS / size) * 1_000_000)).otherwise(limit)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = stored(sample.select("lang", words.alias("key")).where("key <> ''").groupBy("lang", "key").agg(F.count("*").alias("n")))
    tables = [_most_frequent(counts, languages, MAX_WORDS)]
    for n in range(1, LONGEST + 1):
        marked = counts.select("lang", "n", _marked(F.col("key")).alias("word")).where(F.length("word") >= n)
        starts = F.sequence(F.lit(1), F.length("word") - (n - 1))
        grams = marked.select("lang", "n", "word", F.explode(starts).alias("start"))
        grams = grams.select("lang", "n", F.substring("word", F.col("start"), F.lit(n)).alias("key")).where("key NOT IN ('^', '$')")
        tables.append(_most_frequent(grams.groupBy("lang", "key").agg(F.sum("n").alias("n")), languages, MAX_GRAMS))
    return LanguageModel(languages, tables)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside fold 2 of 4 (``held_out``)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    held_out = (fold(F.col("doc_id"), 4) == 2).alias("held_out")
    return model.predict(docs.select("doc_id", "text")).select("doc_id", held_out, "lang_pred", "score")
