"""Severity of toxic language, by ordinal regression on word features.

A cumulative-link model has one weight per feature and one cut per grade:
P(grade > j) = sigmoid(w x - cut_j), with the same weights for every cut.  The
expected severity of a text is the sum of these probabilities over the cuts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import look_up, slices, texts
from pricelens.llm.decontamination import words

FEATURES = 1 << 18


def word_features(batch: list[str], known: dict[str, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its words' feature numbers and 1 + log of how often they occur.

    ``known`` keeps words met before; it starts anew when it holds many.
    """
    if len(known) > 300_000:
        known.clear()
    learn = lambda new: known.update((w, zlib.crc32(w.encode()) % FEATURES) for w in new)
    counted = (np.unique(np.array(x, np.int64), return_counts=True) for x in look_up(list(map(words, batch)), known, learn))
    return [(feature, 1 + np.log(n)) for feature, n in counted]


@dataclass
class SeverityModel:
    """Weights, how much each feature counts, and the cuts between grades."""

    weights: np.ndarray
    rarity: np.ndarray
    cuts: np.ndarray

    def expected_severity(self, batch: list[str], known: dict[str, int]) -> np.ndarray:
        margins = []
        for feature, count in word_features(batch, known):
            value = count * self.rarity[feature]
            size = np.sqrt(value @ value)
            margins.append(value @ self.weights[feature] / size if size else -np.inf)
        return _sigmoid(np.array(margins)[:, None] - self.cuts).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def fit_severity(batch: list[str], grades: np.ndarray, n_grades: int, least_texts: int = 5, rounds: int = 150,
                 step: float = 0.2, penalty: float = 2e-5) -> SeverityModel:
    """Fit by gradient descent on the likelihood of the grades (0 to ``n_grades`` - 1).

    Words in fewer than ``least_texts`` texts count for nothing.
    """
    found = word_features(batch, {})
    row = np.repeat(np.arange(len(found)), [len(f) for f, _ in found])
    feature, value = (np.concatenate(c) for c in zip(*found))
    holding = np.bincount(feature, minlength=FEATURES)
    rarity = np.where(holding >= least_texts, np.log(len(found) / np.maximum(1, holding)), 0.0)
    use = rarity[feature] > 0
    row, feature = row[use], feature[use]
    value = value[use] * rarity[feature]
    value /= np.sqrt(np.bincount(row, value * value, len(found)))[row]

    # The first cut, and the logarithms of the gaps to the next ones, keep the cuts in order.
    shape = np.zeros(n_grades - 1)
    shape[0] = np.log((grades == 0).sum() + 1) - np.log((grades > 0).sum() + 1)
    params = np.concatenate([np.zeros(FEATURES), shape])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, rounds + 1):
        weights, shape = params[:FEATURES], params[FEATURES:]
        gaps = np.exp(np.clip(shape[1:], -20, 4))
        cuts = shape[0] + np.concatenate([[0], np.cumsum(gaps)])
        below = _sigmoid(cuts - np.bincount(row, weights[feature] * value, len(found))[:, None])  # P(grade <= j)
        below = np.column_stack([np.zeros(len(found)), below, np.ones(len(found))])
        low, high = below[np.arange(len(found)), grades], below[np.arange(len(found)), grades + 1]
        slope = 1 - low - high
        chance = np.maximum(high - low, 1e-9)
        by_cut = np.array([((grades == j + 1) * low * (1 - low) - (grades == j) * high * (1 - high)) @ (1 / chance)
                           for j in range(n_grades - 1)])
        by_shape = np.concatenate([[by_cut.sum()], np.cumsum(by_cut[:0:-1])[::-1] * gaps])
        gradient = np.concatenate([np.bincount(feature, value * slope[row], FEATURES), by_shape]) / len(found)
        gradient[:FEATURES] += penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params = params - step * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-5)
    return SeverityModel(params[:FEATURES].astype(np.float32), rarity.astype(np.float32), cuts)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most_labelled: int = 8_000, limit: float = 0.2) -> DataFrame:
    """Every document's expected severity of toxic language, learned from labelled ones.

    ``labels`` marks documents (``doc_id``) as toxic (0 or 1) and of good quality (0 or
    1); the grades are 0 clean, 1 toxic, 2 toxic in a text of low quality.  The model is
    fitted on at most ``most_labelled`` labelled documents, chosen by a hash of their id.

    Returns one row per document row: the id column, ``expected_severity`` (0 to 2) and
    ``is_toxic`` (severity of ``limit`` or more).  Texts without a known word, null
    and empty ones among them, have severity 0.  Rows with equal or null ids are scored like
    any other, and a label counts for every row with its id.  Without labelled texts of both kinds nothing can be learned and every
    severity is 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("_id"), F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2)
        .otherwise(1).alias("_grade")).orderBy(F.xxhash64("_id"), "_id", "_grade").limit(most_labelled)
    # At most most_labelled rows of two numbers.
    sample = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(chosen), "_id").select("text", F.col("_grade").alias("grade"))

    def fit(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        grades = np.asarray(table["grade"]).astype(np.int64)
        if len(np.unique(grades > 0)) == 2:
            model = fit_severity(texts(table["text"]), grades, 3)
            yield pa.RecordBatch.from_pydict(
                {name: [getattr(model, name).tobytes()] for name in ("weights", "rarity", "cuts")})

    # The sample is bounded, so one task fits it; the driver sees only the model.
    fitted = sample.repartition(1).sortWithinPartitions("text", "grade").mapInArrow(
        fit, "weights binary, rarity binary, cuts binary").collect()
    model = docs.sparkSession.sparkContext.broadcast(SeverityModel(
        np.frombuffer(fitted[0]["weights"], np.float32), np.frombuffer(fitted[0]["rarity"], np.float32),
        np.frombuffer(fitted[0]["cuts"]))) if fitted else None

    def score(batches):
        known: dict[str, int] = {}  # goes with the task, so that the worker's next task has the memory
        for batch in slices(batches, 1 << 21):
            severity = np.zeros(batch.num_rows)
            if model is not None and batch.num_rows:
                severity = model.value.expected_severity(texts(batch.column(1)), known)
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "expected_severity": severity, "is_toxic": severity >= limit})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {id_type}, expected_severity double, is_toxic boolean")
