"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. In training those probabilities come
from models that have not seen the row (out-of-fold), so a later model learns how
far it can trust them on new text.

Spark chooses the training rows and the vocabulary; the models, small and fitted on
a bounded sample, are solved with numpy and applied to all texts in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

#: Labelled rows used for fitting: those with the smallest id hashes.
MAX_TRAINING_ROWS = 10_000
FOLDS = 3
#: Terms that the models see: those whose share of documents differs most between
#: a category's examples and the rest.
MAX_TERMS = 500
MIN_ROWS_OF_TERM = 3
#: Word beginnings are terms too, so inflected forms share evidence.
STEM_LENGTHS = (4, 5)
#: Weight of the squared penalty, and steps of the solver.
PENALTY = 2e-5
STEPS = 100

_WORD = re.compile(r"\w+")


def terms_of(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] for w in words} for n in STEM_LENGTHS))


@dataclass(frozen=True)
class ToxicityChain:
    """``weights[k]`` holds the bias, one weight per term, and one per earlier category."""

    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray]


class NoLabelledRows(ValueError):
    """There is nothing to learn the categories from."""


def untrained_chain(categories: list[str]) -> ToxicityChain:
    """A chain that holds no text for toxic: all its probabilities are next to 0."""
    return ToxicityChain(list(categories), {}, [np.append(-np.inf, np.zeros(k)) for k in range(len(categories))])


def _probabilities(text: str | None, terms: dict[str, int], weights: list[np.ndarray]) -> list[float]:
    found = [1 + terms[t] for t in terms_of(text) if t in terms]
    chain: list[float] = []
    for w in weights:
        score = w[0] + w[found].sum() + sum(p * v for p, v in zip(chain, w[1 + len(terms) :]))
        chain.append(float(_sigmoid(score)))
    return chain


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by accelerated gradient descent; ``x`` starts with a column of ones."""
    # Rare terms are stretched to the size of common ones, or they would hardly move.
    stretch = 1 / np.maximum(np.sqrt((x * x).mean(axis=0)), 0.02).astype(x.dtype)
    x = x * stretch
    # The steepest curvature, by power iteration, gives the longest safe step.
    way = np.ones(x.shape[1], dtype=x.dtype)
    for _ in range(20):
        way = x.T @ (x @ (way / np.linalg.norm(way)))
    step = 1 / (0.3 * float(np.linalg.norm(way)) / len(y) + PENALTY)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for k in range(STEPS):
        gradient = x.T @ (_sigmoid(x @ ahead) - y) / len(y) + PENALTY * ahead
        before, w = w, ahead - step * gradient
        ahead = w + k / (k + 3) * (w - before)
    return w * stretch


def _telling_terms(rows: DataFrame, categories: list[str]) -> list[str]:
    """The vocabulary, by the two-sample test for a difference of shares (absolute z value)."""
    size = rows.agg(F.count(F.lit(1)), *(F.sum(c) for c in categories)).first()
    counts = rows.select(F.explode("_terms").alias("_term"), *categories).groupBy("_term")
    counts = counts.agg(F.count(F.lit(1)).alias("_n"), *(F.sum(c).alias(f"_n_{c}") for c in categories))

    def z(category: str, examples: float) -> Column:
        rest = size[0] - examples
        if not examples or not rest:
            return F.lit(0.0)
        share = F.col("_n") / size[0]
        inside = F.col(f"_n_{category}")
        spread = F.sqrt(share * (1 - share) * (1 / examples + 1 / rest))
        return F.when(spread > 0, F.abs(inside / examples - (F.col("_n") - inside) / rest) / spread).otherwise(0.0)

    scores = [z(c, n) for c, n in zip(categories, size[1:])]
    best = counts.where(F.col("_n") >= MIN_ROWS_OF_TERM).withColumn("_z", F.greatest(F.lit(0.0), F.lit(0.0), *scores))
    return [r[0] for r in best.orderBy(F.desc("_z"), "_term").limit(MAX_TERMS).select("_term").collect()]


def train_chain(
    labelled: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityChain:
    """Fit one model per 0/1 column of ``categories``, in that order.

    Rows with a null in any category are not used. Of the rest, at most ``max_rows``
    are, chosen by the hash of their id. Raises NoLabelledRows, a ValueError, when no
    row is left.
    """
    usable = labelled.dropna(subset=categories)
    last = usable.select(F.xxhash64(id_col).alias("_h")).orderBy("_h").limit(max_rows).agg(F.max("_h")).first()[0]
    if last is None:
        raise NoLabelledRows("no labelled rows to train on")

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(terms_of(t)))

    rows = usable.where(F.xxhash64(id_col) <= last).select(
        F.xxhash64(id_col).alias("_h"), *(F.col(c).cast("double").alias(c) for c in categories), terms(text_col).alias("_terms")
    )
    rows = stage(rows, "toxicity-terms")
    vocabulary = _telling_terms(rows, categories)
    known = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    sample = rows.withColumn("_terms", F.array_intersect("_terms", known)).orderBy("_h").limit(max_rows).collect()
    index = {t: i for i, t in enumerate(vocabulary)}
    x = np.zeros((len(sample), 1 + len(index)), dtype=np.float32)
    x[:, 0] = 1
    for i, row in enumerate(sample):
        x[i, [1 + index[t] for t in row["_terms"]]] = 1
    fold = np.arange(len(sample)) % FOLDS
    weights = []
    for k, category in enumerate(categories):
        y = np.array([row[category] for row in sample], dtype=np.float32)
        weights.append(_fit(x, y))
        if k + 1 < len(categories):
            unseen = np.zeros(len(y), dtype=np.float32)
            for f in range(FOLDS):
                if (fold != f).any():
                    unseen[fold == f] = _sigmoid(x[fold == f] @ _fit(x[fold != f], y[fold != f]))
            x = np.c_[x, unseen]
    return ToxicityChain(list(categories), index, weights)


def with_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``toxicity``: a struct of one probability per category.

    Null and empty texts are scored as texts without words. All rows and columns
    stay; a column named ``toxicity`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((chain.terms, chain.weights))
    categories = chain.categories

    @F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in categories]))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_probabilities(t, *model.value) for t in texts], columns=categories, dtype=float)

    return docs.withColumn("toxicity", score(text_col))
