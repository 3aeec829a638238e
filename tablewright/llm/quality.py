"""Quality of texts, by a regularised quadratic discriminant over statistics of the document.

Each text becomes a short vector: logarithms of its sizes, variance-stabilised shares of its kinds of
bytes, and how much its words repeat.  Good and poor texts each get a Gaussian of their own.  The
sums that its mean and covariance need are added up over all labelled texts, so training collects a
fixed number of figures whatever the data.  Covariances shrink towards equal variances, the more the
fewer texts a class has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.word_hashes import CHUNK, WordHasher

BYTES = np.arange(256)
UPPER, LOWER = (BYTES >= 65) & (BYTES <= 90), (BYTES >= 97) & (BYTES <= 122)
DIGIT, BEYOND_ASCII = (BYTES >= 48) & (BYTES <= 57), BYTES >= 128
BLANK = (BYTES <= 32) | (BYTES == 127)
PROSE_MARKS = np.isin(BYTES, list(b".,;:!?'\"-()"))
SYMBOL = ~(UPPER | LOWER | DIGIT | BEYOND_ASCII | BLANK | PROSE_MARKS)
STATISTICS = 12
# Shares are taken of so many words more than there are, so those of short texts stay near zero.
FEW_WORDS = 20
# Log-odds beyond this say no more: real texts are not exactly Gaussian.
MOST_LOG_ODDS = 12.0


def statistics(hasher: WordHasher, text: str | None) -> np.ndarray:
    """The statistics of the whole text; NaN for a text without words, or NULL."""
    data = (text or "").encode("utf-8", "surrogatepass")
    _, repeats = np.unique(hasher.hashes(data), return_counts=True)
    words = int(repeats.sum())
    if not words:
        return np.full(STATISTICS, np.nan)
    raw, held = np.frombuffer(data, np.uint8), np.zeros(256, np.int64)
    for at in range(0, len(raw), CHUNK):
        held += np.bincount(raw[at : at + CHUNK], minlength=256)
    letters = held[UPPER | LOWER | BEYOND_ASCII].sum()
    size = len(raw) + 5 * FEW_WORDS
    shares = np.array([
        held[UPPER].sum() / (letters + 5 * FEW_WORDS),
        held[DIGIT].sum() / size,
        held[PROSE_MARKS].sum() / size,
        held[SYMBOL].sum() / size,
        min(1.0, held[list(b".!?")].sum() / (words + FEW_WORDS)),
        min(1.0, held[10] / (words + FEW_WORDS)),
        (words - len(repeats)) / (words + FEW_WORDS),
        (repeats.max() - 1) / (words + FEW_WORDS),
    ])
    return np.concatenate([
        [np.log(words), np.log(len(raw) / words), _entropy(repeats), _entropy(held[held > 0])],
        np.arcsin(np.sqrt(shares)),
    ])


def _entropy(counts: np.ndarray) -> float:
    share = counts / counts.sum()
    return float(-(share * np.log(share)).sum())


@dataclass
class Gaussian:
    """A class: its share of the texts, its mean, and the inverse Cholesky factor of its covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log of share times density, up to a constant that all classes have in common."""
        apart = (rows - self.mean) @ self.whiten.T
        return np.log(self.share) + np.log(np.diag(self.whiten)).sum() - (apart**2).sum(axis=1) / 2


def _gaussian(n: float, sums: np.ndarray, products: np.ndarray, total: float, spread: np.ndarray) -> Gaussian:
    """From a class's summed vectors and outer products; ``spread`` scales each statistic."""
    mean, p = sums / n, len(sums)
    covariance = (products / n - np.outer(mean, mean)) / np.outer(spread, spread)
    # The oracle-approximating weight of equal variances (Chen, Wiesel, Eldar and Hero, 2010).
    trace, squares = np.trace(covariance), (covariance**2).sum()
    above, below = (1 - 2 / p) * squares + trace**2, (n + 1 - 2 / p) * (squares - trace**2 / p)
    weight = min(1.0, above / below) if below > 0 else 1.0
    shrunk = (1 - weight) * covariance + (weight * trace / p + 1e-3) * np.eye(p)
    return Gaussian(n / total, mean, np.linalg.inv(np.linalg.cholesky(shrunk)) / spread)


@dataclass
class QualityModel:
    """Gaussians of poor and of good texts, and the share of good ones.

    The share is the score of texts without words, and of all texts if a class is missing."""

    poor: Gaussian | None = None
    good: Gaussian | None = None
    share: float = 0.5

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each row of statistics to be good."""
        if self.poor is None or self.good is None:
            return np.full(len(rows), self.share)
        odds = self.good.log_density(rows) - self.poor.log_density(rows)
        chances = 1 / (1 + np.exp(-np.clip(odds, -MOST_LOG_ODDS, MOST_LOG_ODDS)))
        return np.where(np.isnan(chances), self.share, chances)


def describer() -> Callable[[Column | str], Column]:
    """A column function from whole texts to their statistics."""

    @F.arrow_udf("array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            yield pa.array([statistics(hasher, text.as_py()) for text in texts], pa.list_(pa.float64()))

    return describe


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, STATISTICS)


def train(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from rows of ``doc_id`` and ``statistics`` that ``labels`` marks with ``quality`` 0 or 1.

    An id labelled more than once takes the larger mark; NULL ids and marks are left out, and texts
    without words.  Every labelled text counts, also one that repeats its id.  With labels of one kind
    only, that kind is predicted for all texts; without any, each scores one half."""
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.max("quality") > 0).cast("int").alias("good")
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
        for batch in batches:
            rows, good = _rows(batch["statistics"]), batch["good"].to_numpy()
            rows = np.column_stack([np.ones(len(rows)), rows])
            for kind in (0, 1):
                some = rows[(good == kind) & ~np.isnan(rows[:, 1])]
                sums[kind] += some.T @ some
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    used = described.select("doc_id", "statistics").join(marks, "doc_id").select("statistics", "good")
    cells = used.mapInArrow(summed, "cell BIGINT, value DOUBLE").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.zeros(2 * (STATISTICS + 1) ** 2)
    for row in cells.collect():
        sums[row["cell"]] = row["value"]
    sums = sums.reshape(2, STATISTICS + 1, STATISTICS + 1)
    counts = sums[:, 0, 0]
    if not counts.any():
        return QualityModel()
    share = float(counts[1] / counts.sum())
    if not counts.all():
        return QualityModel(share=share)
    whole = sums.sum(axis=0) / counts.sum()
    spread = np.sqrt(np.maximum(np.diag(whole)[1:] - whole[0, 1:] ** 2, 1e-6))
    poor, good = (_gaussian(s[0, 0], s[0, 1:], s[1:, 1:], counts.sum(), spread) for s in sums)
    return QualityModel(poor, good, share)


def predictor(spark: SparkSession, model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from the statistics of texts to their probability of being good."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array(shared.value.scores(_rows(lists)))

    return predict
