"""Toxicity by cumulative-link ordinal regression on sparse text features.

Severity has ordered grades.  One weight vector gives every text a score, and
ordered thresholds cut the score into grades: ``P(grade > k)`` is the logistic
function of ``score - threshold[k]``.  The expected severity is the sum of these
probabilities.

Features are words and beginnings of words, so inflected and newly coined forms
of a stem count too.  The model is fitted on a bounded sample of graded texts;
scoring reads every text in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from civicdata import runtime
from civicdata.llm.words import in_small_batches

runtime.ship_by_value(__name__)

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
# Distinct words whose weight a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1 << 19


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a star."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


def distinct_words(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


@dataclass
class SeverityModel:
    """Feature weights and ascending thresholds between the grades 0, 1, 2, ..."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade of each score."""
        return logistic(scores[:, None] - self.thresholds).sum(axis=1)

    def scores(self, texts: Iterable[str | None], known: dict[str, float]) -> np.ndarray:
        """Sum of the weights of each text's distinct words; ``known`` remembers the weights of words."""
        found = []
        for text in texts:
            words = distinct_words(text)
            for word in words:
                if word not in known:
                    known[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
            found.append(sum(map(known.__getitem__, words)))
        return np.array(found, float)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def telling_features(found_in: Iterable[Iterable[str]], grades: np.ndarray, min_texts: int, min_z: float) -> list[str]:
    """Features found in significantly more of the texts with a grade above 0 than of the others."""
    bad, good = Counter(), Counter()
    for found, grade in zip(found_in, grades):
        (bad if grade > 0 else good).update(set(found))  # a text counts once, however often it holds the feature
    n_bad, n_good = max(int((grades > 0).sum()), 1), max(int((grades == 0).sum()), 1)
    told = []
    for feature in bad:  # a feature found in good texts only is no sign of severity
        b, g = bad[feature], good[feature]
        share = (b + g + 1) / (n_bad + n_good + 2)
        z = (b / n_bad - g / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
        if b + g >= min_texts and z >= min_z:
            told.append(feature)
    return sorted(told)


def fit_severity(texts: list[str | None], grades: np.ndarray, min_texts: int = 5, min_z: float = 6.0,
                 l2: float = 1e-3, steps: int = 400, rate: float = 0.05) -> SeverityModel:
    """Fit weights and thresholds by maximum likelihood with Adam steps.

    Without texts, or with one grade only, everything has severity 0.
    """
    grades = np.asarray(grades, int)
    top = int(grades.max()) if len(grades) else 0
    if top == 0 or grades.min() > 0:
        return SeverityModel({}, np.full(1, np.inf))
    # The texts are read twice, so that only the features in use are held.
    count = lambda text: Counter(f for word in distinct_words(text) for f in features_of(word))
    names = telling_features(map(count, texts), grades, min_texts, min_z)
    place = {name: i for i, name in enumerate(names)}
    entries = [(row, place[f], n) for row, found in enumerate(map(count, texts)) for f, n in found.items() if f in place]
    rows, cols, values = (np.array(x) for x in zip(*entries)) if entries else (np.empty(0, int),) * 3
    # Parameters: weights, first threshold, logarithms of the gaps between thresholds.
    p = np.concatenate([np.zeros(len(names)), [1.0], np.zeros(top - 1)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    share = np.bincount(grades, minlength=top + 1)[grades]
    balance = (1 / share / (top + 1))[:, None]
    unpack = lambda p: (p[:len(names)], p[len(names)] + np.concatenate([[0], np.cumsum(np.exp(p[len(names) + 1:]))]))
    for step in range(1, steps + 1):
        weights, thresholds = unpack(p)
        scores = np.bincount(rows, values * weights[cols], minlength=len(grades)) if len(rows) else np.zeros(len(grades))
        reach = logistic(scores[:, None] - thresholds)
        # Likelihood of a grade: P(grade > k - 1) - P(grade > k).
        padded = np.hstack([np.ones((len(grades), 1)), reach, np.zeros((len(grades), 1))])
        slope = np.hstack([np.zeros((len(grades), 1)), reach * (1 - reach), np.zeros((len(grades), 1))])
        each = np.arange(len(grades))
        chance = np.maximum(padded[each, grades] - padded[each, grades + 1], 1e-12)[:, None]
        cut = np.zeros_like(padded)
        cut[each, grades] = slope[each, grades]
        cut[each, grades + 1] = -slope[each, grades + 1]
        by_threshold = (cut / chance * balance)[:, 1:-1]  # gradient of the log-likelihood by score - threshold
        by_score = by_threshold.sum(axis=1)
        gaps = np.exp(p[len(names) + 1:])
        tail = by_threshold.sum(axis=0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([
            l2 * weights - (np.bincount(cols, values * by_score[rows], minlength=len(names)) if len(rows) else 0),
            [tail[0]], gaps * tail[1:]])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        p = p - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    weights, thresholds = unpack(p)
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds)


def grade_by_density(texts: list[str | None], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Turn yes-or-no labels into grades: toxic texts in equal parts by how many telling words they hold."""
    toxic = np.asarray(toxic, int)
    told = set(telling_features(map(distinct_words, texts), toxic, 5, 6.0))
    density = np.array([len(distinct_words(text) & told) for text in texts], int)
    cuts = np.quantile(density[toxic > 0], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic > 0, 1 + np.searchsorted(cuts, density, side="left"), 0)


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    label_col: str, per_label: int) -> pd.DataFrame:
    """At most ``per_label`` texts of each label, those with the smallest id hashes; a repeated id gives one text.

    The chosen ids are stored, so Spark knows how few they are and sends them to
    the documents instead of shuffling these.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .filter("id IS NOT NULL").distinct()
    first = [known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label) for label in (0, 1)]
    chosen = runtime.cut_lineage(first[0].unionAll(first[1]), spark, "toxicity/sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return found.toPandas().sort_values(["id", "label"], ignore_index=True)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", into: str = "severity") -> DataFrame:
    """``docs`` with the expected severity of the whole text in ``into``; null and empty texts have no words."""

    @pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > REMEMBERED_WORDS:
                known = {}
            yield pd.Series(model.severity(model.scores(texts, known)))

    return in_small_batches(docs).withColumn(into, severity(F.col(text_col)))


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_label: int = 3000) -> SeverityModel:
    """Fit a model on at most ``per_label`` toxic and as many other texts of ``labels``.

    Of documents that repeat an id the smallest text is taken; an id with both labels counts for each.
    """
    sample = labelled_sample(spark, docs, labels, id_col, text_col, label_col, per_label)
    texts, toxic = sample["text"].tolist(), sample["label"].to_numpy(int)
    return fit_severity(texts, grade_by_density(texts, toxic))
