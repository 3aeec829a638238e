"""Toxicity categories of texts, by a chain of linear classifiers.

Categories are predicted one after the other; each logistic regression sees the words of a text
and the log-odds of the categories before it.  For training those come from models that did not
see the text (out of fold), so a later model learns how far it can trust the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.word_hashes import NOT_LETTERS, WordHasher

WORDS = 1 << 18
CHOSEN_WORDS = 4_096
LEAST_TEXTS = 3
SAMPLE_LABELS = 20_000
FOLDS = 4
STEPS, RATE, L2 = 300, 0.1, 1e-3


def word_set(hasher: WordHasher, text: str | None) -> np.ndarray:
    """The distinct hashed words of the whole text; a NULL text has none."""
    hashes = hasher.hashes((text or "").encode("utf-8", "surrogatepass"))
    return np.unique(hashes >> np.uint64(64 - WORDS.bit_length() + 1)).astype(np.int32)


@dataclass
class Linear:
    """Logistic regression over word sets and a few further numbers."""

    words: np.ndarray
    further: np.ndarray
    base: float

    def log_odds(self, texts: list[np.ndarray], further: np.ndarray) -> np.ndarray:
        sums = np.array([self.words[t].sum() for t in texts])
        return sums + further @ self.further + self.base


def _telling_words(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The words whose share of texts differs most between the classes, in standard errors."""
    def held(chosen: np.ndarray) -> np.ndarray:
        some = [t for t, c in zip(texts, chosen, strict=True) if c]
        return np.bincount(np.concatenate(some), minlength=WORDS) if some else np.zeros(WORDS, int)

    yes, no = held(labels), held(~labels)
    share = (yes + no) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / max(1, labels.sum()) + 1 / max(1, (~labels).sum())))
    apart = np.abs(yes / max(1, labels.sum()) - no / max(1, (~labels).sum())) / (error + 1e-9)
    apart[yes + no < LEAST_TEXTS] = 0
    best = np.argsort(-apart, kind="stable")[:CHOSEN_WORDS]
    return best[apart[best] > 2]


def fit(texts: list[np.ndarray], further: np.ndarray, labels: np.ndarray) -> Linear:
    """Penalised logistic regression by full gradients with adaptive steps."""
    chosen = _telling_words(texts, labels)
    column = np.full(WORDS, -1)
    column[chosen] = np.arange(len(chosen))
    cells = [column[t][column[t] >= 0] for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(c) for c in cells])
    columns = np.concatenate([*cells, np.zeros(0, int)]).astype(int)
    theta = np.zeros(len(chosen) + further.shape[1] + 1)
    theta[-1] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    k = len(chosen)
    for step in range(1, STEPS + 1):
        odds = np.bincount(rows, theta[columns], len(texts)) + further @ theta[k:-1] + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        gradient = np.concatenate(
            [np.bincount(columns, error[rows], k), error @ further, [error.sum()]]
        ) / len(texts)
        gradient[:-1] += L2 / 10 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    words = np.zeros(WORDS, np.float32)
    words[chosen] = theta[:k]
    return Linear(words, theta[k:-1], float(theta[-1]))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray) -> list[Linear]:
    """One model per column of ``labels``; texts are dealt to FOLDS folds in their given order."""
    folds = np.arange(len(texts)) % FOLDS
    further, models = np.zeros((len(texts), 0)), []
    for truth in labels.T.astype(bool):
        unseen = np.zeros(len(texts))
        for fold in range(FOLDS):
            mine = folds == fold
            if mine.any() and not mine.all():
                model = fit([texts[i] for i in np.flatnonzero(~mine)], further[~mine], truth[~mine])
                unseen[mine] = model.log_odds([texts[i] for i in np.flatnonzero(mine)], further[mine])
        models.append(fit(texts, further, truth))
        further = np.column_stack([further, np.clip(unseen, -10, 10)])
    return models


def train(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_labels: int = SAMPLE_LABELS
) -> list[Linear]:
    """Learn the categories - 0/1 columns of ``labels``, in chain order - from the texts they name.

    About ``sample_labels`` labelled ids, chosen by a hash, are used; their size bounds the
    broadcast and the one task that fits.  An id labelled more than once takes the larger value;
    a NULL label counts as 0.  Without labelled texts the chain is empty."""
    spark = docs.sparkSession
    total = labels.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = (
        labels.where(F.col("doc_id").isNotNull() & (drawn < (1 << 30) * sample_labels / max(1, total)))
        .groupBy("doc_id")
        .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("int").alias(c) for c in categories])
    )

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(NOT_LETTERS)
        for batch in batches:
            found = [word_set(hasher, text).tobytes() for text in batch.pop("text")]
            yield batch.assign(words=found)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [batch for batch in batches if len(batch)]:
            table = pd.concat(parts, ignore_index=True)
            table = table.sort_values(["drawn", "doc_id", "words"], ignore_index=True)
            texts = [np.frombuffer(w, np.int32) for w in table["words"]]
            for model in fit_chain(texts, table[list(categories)].to_numpy()):
                yield pd.DataFrame({
                    "words": [model.words.tobytes()], "further": [model.further.tolist()], "base": [model.base]
                })

    kinds = ", ".join(f"{c} INT" for c in categories)
    used = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", drawn.alias("drawn"), *categories, "text"
    )
    rows = (
        used.mapInPandas(words, f"doc_id BIGINT, drawn BIGINT, {kinds}, words BINARY")
        .repartition(1)
        .mapInPandas(fitted, "words BINARY, further ARRAY<DOUBLE>, base DOUBLE")
        .collect()
    )
    models = [Linear(np.frombuffer(r["words"], np.float32), np.array(r["further"]), r["base"]) for r in rows]
    return sorted(models, key=lambda m: len(m.further))


def predictor(
    spark: SparkSession, models: list[Linear], categories: Sequence[str]
) -> Callable[[Column | str], Column]:
    """A column function from whole texts to a struct with each category's probability.

    An empty chain gives probability 0 for all."""
    shared = spark.sparkContext.broadcast(models)
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in categories])

    @F.arrow_udf(schema)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(NOT_LETTERS)
        for texts in batches:
            found = [word_set(hasher, text.as_py()) for text in texts]
            further, chances = np.zeros((len(found), 0)), []
            for model in shared.value:
                odds = model.log_odds(found, further)
                further = np.column_stack([further, np.clip(odds, -10, 10)])
                chances.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            chances = chances or [np.zeros(len(found))] * len(categories)
            yield pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in chances], list(categories))

    return predict
