"""Toxicity by a classifier chain.

Categories are predicted one after the other: each linear model sees which
telling words a text holds and the probabilities of the categories before it.
While training, those probabilities are predicted out of fold, so a later model
learns from the errors that it will meet in use. The last category is the
label ``toxic`` itself and gives the verdict.

The labels name no kinds of toxicity, so the categories before the last are
found in them: words typical of toxic texts fall into groups that occur
together, such as the abuse of one language, and a toxic text belongs to every
group it has a word of.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.storage import saved
from slotlens.llm.words import first_per_group, text_slices

GROUPS = ["kind_1", "kind_2", "kind_3"]
TYPICAL = 4  # a typical word's share of toxic texts is this many times its share of the others
VERDICT = "toxic"
PER_CLASS = 5000
VOCABULARY = 400
FOLDS = 4
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    words: list[str]
    categories: list[str]
    weights: list[np.ndarray]  # per category: words, categories before it, constant


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last column of x is the constant."""
    beta = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = _sigmoid(x @ beta)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _with_constant(x: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([x, *before, np.ones(len(x))])


def fit_chain(x: np.ndarray, categories: dict[str, np.ndarray], words: list[str]) -> ToxicityChain:
    """Fit one model per category in the given order on word presence ``x``."""
    fold = np.arange(len(x)) % FOLDS
    before: list[np.ndarray] = []
    weights = []
    for y in categories.values():
        full = _with_constant(x, before)
        outside = np.zeros(len(x))
        for k in range(FOLDS):
            if (fold == k).any():
                outside[fold == k] = _sigmoid(full[fold == k] @ _logistic(full[fold != k], y[fold != k]))
        weights.append(_logistic(full, y))
        before.append(outside)
    return ToxicityChain(words, list(categories), weights)


def group_words(x: np.ndarray, groups: int) -> np.ndarray:
    """Number the group of each word, a column of word presence ``x``; words of the same rows go together.

    Groups start from frequent words that seldom meet, then every word joins the
    group whose rows are most like its own until none moves. There can be fewer
    groups than asked for.
    """
    size = x.sum(axis=0)
    unit = x / np.sqrt(np.maximum(size, 1))
    apart, centre = np.ones(len(size)), np.zeros((len(x), groups))
    group = np.full(len(size), -1)
    if len(size):
        for g in range(groups):
            centre[:, g] = unit[:, (size * apart).argmax()]
            apart = np.minimum(apart, 1 - centre[:, g] @ unit)
    for _ in range(20):
        before, group = group, (centre.T @ unit).argmax(axis=0)
        if (group == before).all():
            break
        centre = np.column_stack([x[:, group == g].sum(axis=1) for g in range(groups)])
        centre /= np.maximum(np.linalg.norm(centre, axis=0), 1)
    return group


def toxic_kinds(x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Which rows of word presence ``x`` belong to each kind of toxicity; only toxic ones do."""
    bad, good = x[toxic > 0], x[toxic == 0]
    typical = np.flatnonzero(bad.sum(axis=0) / max(len(bad), 1) > TYPICAL * good.sum(axis=0) / max(len(good), 1))
    group = group_words(bad[:, typical], len(GROUPS))
    return {name: toxic * x[:, typical[group == g]].any(axis=1) for g, name in enumerate(GROUPS)}


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Learn from labelled documents, at most PER_CLASS toxic and PER_CLASS others.

    The words used are those whose share among toxic rows differs most from
    that among the others, measured in standard errors.
    Labels without a document and null labels are passed over. With no toxic
    row to learn from, nothing is found toxic.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("key"), "toxic")
    chosen = first_per_group(labels, "toxic", "key", PER_CLASS).select("key", "toxic")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words")
    texts = docs.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = saved(spark, texts.join(F.broadcast(chosen), "key").select("key", "toxic", words), "labelled-words")
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not n.get(1):
        return ToxicityChain([], [*GROUPS, VERDICT], [])
    bad, good = n[1], max(n.get(0, 0), 1)
    seen = rows.select("toxic", F.explode("words").alias("word")).where(F.col("word") != "")
    seen = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    share = (F.col("bad") + F.col("good") + 1) / (bad + good + 2)
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    telling = F.abs(F.col("bad") / bad - F.col("good") / good) / error
    known = sorted(r["word"] for r in seen.orderBy(telling.desc(), "word").limit(VOCABULARY).collect())
    found = rows.select("key", "toxic", F.array_intersect("words", F.lit(known)).alias("words"))
    found = sorted(found.collect(), key=lambda r: (r["key"], r["toxic"], sorted(r["words"])))
    toxic = np.array([r["toxic"] for r in found], float)
    x = _presence([r["words"] for r in found], {w: i for i, w in enumerate(known)})
    return fit_chain(x, toxic_kinds(x, toxic) | {VERDICT: toxic}, known)


def _presence(rows: list[list[str]], at: dict[str, int]) -> np.ndarray:
    x = np.zeros((len(rows), len(at)))
    for i, words in enumerate(rows):
        x[i, [at[w] for w in words]] = 1
    return x


def toxicity_of(chain: ToxicityChain) -> Callable[[str | Column], Column]:
    """A column function: text to struct of one probability per category, in chain order.

    Whole texts are read. Null and empty texts count as texts without words.
    """
    at = {w: i for i, w in enumerate(chain.words)}
    schema = ", ".join(f"{c} double" for c in chain.categories)
    find = re.compile(r"[^\W\d_]+").findall

    @F.pandas_udf(schema)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.zeros((0, len(chain.categories)))]
            for texts in text_slices(batch):
                before: list[np.ndarray] = []
                x = _presence([list(at.keys() & set(find(t.lower()))) for t in texts], at)
                for weights in chain.weights:
                    before.append(_sigmoid(_with_constant(x, before) @ weights))
                parts.append(np.column_stack(before) if before else np.zeros((len(texts), len(chain.categories))))
            yield pd.DataFrame(np.concatenate(parts), columns=chain.categories)

    return predict


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, toxic (the verdict), score, and the probability of each category before it."""
    chain = learn_toxicity(spark, docs, labels)
    found = docs.select("doc_id", toxicity_of(chain)("text").alias("_found"))
    return found.select(
        "doc_id",
        (F.col(f"_found.{VERDICT}") >= THRESHOLD).alias("toxic"),
        F.col(f"_found.{VERDICT}").alias("score"),
        *[F.col(f"_found.{c}") for c in chain.categories[:-1]],
    )


def keep_civil(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not found toxic, with their columns as they were."""
    return docs.where(toxicity_of(learn_toxicity(spark, docs, labels))("text")[VERDICT] < THRESHOLD)
