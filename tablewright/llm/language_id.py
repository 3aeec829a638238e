"""Language of a text, by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies cover every training text.  The weights are learned on a bounded sample of
each language by follow-the-regularised-leader with elastic-net penalties, which leaves most of
them at zero; texts held back from that sample set the temperature that turns scores into
calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.kept import forget

ORDERS = (1, 2, 3)
FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 2_000
CHUNK = 1 << 20
UNDETERMINED = "und"

RATE, SMOOTHING, L1, L2, PASSES = 0.5, 1.0, 0.05, 0.05, 2
PREDICTION = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())
])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of the whole text, lower-cased, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), CHUNK):
        chunk = codes[at : at + CHUNK + max(ORDERS) - 1]
        rolled = np.zeros(len(chunk), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            if len(chunk) < order:
                break
            rolled = rolled[: len(chunk) - order + 1] * np.uint32(0x01000193) + chunk[order - 1 :]
            if order in ORDERS:
                hashed = (rolled[:CHUNK] + np.uint32(order)) * np.uint32(0x9E3779B1)
                total += np.bincount(hashed >> np.uint32(17), minlength=FEATURES)
    found = np.flatnonzero(total)
    return found.astype(np.int32), total[found]


@dataclass
class LanguageModel:
    languages: list[str] = field(default_factory=list)
    idf: np.ndarray | None = None
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _tfidf(*ngram_counts(text), self.idf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, values = self.vector(text)
        chances = _softmax((values @ self.weights[found]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], min(1.0, float(chances[best]))


def _tfidf(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.log1p(counts) * idf[found]
    return found, (values / (np.linalg.norm(values) or 1.0)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each n-gram occurs, and last the number of texts.

    Each task adds up its own texts; the result has FEATURES + 1 numbers whatever the data."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals[ngram_counts(text.as_py())[0]] += 1
                totals[-1] += 1
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["feature", "texts"])

    summed = texts.select("text").mapInArrow(counted, "feature BIGINT, texts BIGINT")
    rows = summed.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    totals = np.zeros(FEATURES + 1, np.int64)
    for row in rows:
        totals[row["feature"]] = row["texts"]
    return totals


def _follow_leader(texts: list, labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights after PASSES over the texts, each weight solved from its summed gradients."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(found: np.ndarray | slice) -> np.ndarray:
        pulled = np.sign(z[found]) * np.maximum(np.abs(z[found]) - L1, 0)
        return -pulled / ((SMOOTHING + np.sqrt(n[found])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            found, values = texts[i]
            w = weights(found)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            grown = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(n[found])) / RATE * w
            n[found] = grown
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the scores of held-back texts are likeliest."""
    tried = np.geomspace(0.02, 20, 300)
    rows = np.arange(len(labels))
    loss = [-np.log(_softmax(scores / t)[rows, labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a NULL text or language are left out.

    About ``sample_per_language`` texts of each language, chosen by a hash of id and text, fit the
    weights; all texts count for the document frequencies.  Without any row the model knows no
    language."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    held = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not held:
        return LanguageModel()
    languages = sorted(held)
    totals = document_frequencies(rows)
    idf = (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32)

    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, sample_per_language / held[name])])
    sample = rows.where(picked < share[F.col("lang")]).select("text", "lang", picked.alias("drawn"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [_tfidf(*ngram_counts(text), idf) for text in batch["text"]]
            yield pd.DataFrame({
                "found": [f.tobytes() for f, _ in pairs], "tfidf": [v.tobytes() for _, v in pairs],
                "lang": batch["lang"], "drawn": batch["drawn"],
            })

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(batches, ignore_index=True).sort_values(["drawn", "lang"], ignore_index=True)
        texts = [
            (np.frombuffer(f, np.int32), np.frombuffer(v, np.float32))
            for f, v in zip(table["found"], table["tfidf"], strict=True)
        ]
        labels = table["lang"].map(languages.index).to_numpy()
        held_back = np.arange(len(texts)) % 5 == 4
        fit = [t for t, back in zip(texts, held_back, strict=True) if not back]
        weights = _follow_leader(fit, labels[~held_back], len(languages)).astype(np.float32)
        scores = [v @ weights[f] for (f, v), back in zip(texts, held_back, strict=True) if back]
        temperature = _temperature(np.array(scores), labels[held_back]) if scores else 1.0
        yield pd.DataFrame({"weights": [weights.tobytes()], "temperature": [temperature]})

    schema = "found BINARY, tfidf BINARY, lang STRING, drawn DOUBLE"
    # One task fits the bounded sample.
    row = sample.mapInPandas(vectors, schema).repartition(1).mapInPandas(
        fitted, "weights BINARY, temperature DOUBLE"
    ).first()
    weights = np.frombuffer(row["weights"], np.float32).reshape(FEATURES, -1)
    return LanguageModel(languages, idf, weights, row["temperature"])


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from whole texts to ``struct<lang_pred, score>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        for texts in batches:
            found = [shared.value.predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang_pred", "score"],
            )

    return predict
