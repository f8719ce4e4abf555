"""Document quality scores from a kernel ridge classifier over simple text statistics.

Random Fourier features approximate a Gaussian kernel over the standardized statistics. Each partition
of the training rows sums its share of the normal equations, the ridge weights solve their total, and
an isotonic fit on rows kept aside turns raw scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokendesk.llm.text import utf8
from tokendesk.operators.lineage import materialize

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
SPACES = b" \t\n\x0b\x0c\r"
STOPS = b".,;:'\"()-?"
SYMBOLS = b"#*$%&|<>{}[]=+_~^\\/@!"
N_STATISTICS = 13
FEATURES = 256
RIDGE = 1e-3
# Expected number of labelled rows that are fitted on; a quarter of them calibrates.
TRAINING_ROWS = 40_000
ROWS_PER_SUM = 5_000


def statistics(text: bytes) -> list[float]:
    """Shares of character kinds, repetition of words and lines, and sizes, over the whole text."""
    size = max(len(text), 1)
    words = text.split()
    n = max(len(words), 1)
    lines = text.split(b"\n")
    without = lambda kind: 1 - len(text.translate(None, kind)) / size if text else 0.0
    ends_in_symbol = sum(map(text.count, (b"! ", b"| ", b"% ", b"* ", b"$ ", b"& ", b"# "))) / n
    return [
        math.log1p(len(words)), math.log1p(len(text) / n), math.log1p(len(text) / len(lines)),
        without(UPPER), without(LOWER), without(DIGITS), without(SPACES), without(STOPS), without(SYMBOLS),
        min(ends_in_symbol, 1.0), len(set(words)) / n, len(set(lines)) / len(lines),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
    ]


class Model(NamedTuple):
    """Arrays of bounded size: statistics' scales, kernel features, weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        standard = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(standard @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.steps, self.chances), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` of every document; a null text counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(text) for text in utf8(batch.column(1))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], [id_col, "stats"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measured, f"`{id_col}` {kind}, stats array<double>")


def training_labels(labels: DataFrame, id_col: str, training_rows: int = TRAINING_ROWS, seed: int = 7) -> DataFrame:
    """About ``training_rows`` of the labelled ids, chosen by a hash: few enough to broadcast.

    With them, only the texts that the model is fitted on need to be measured.
    """
    labels = labels.where("label is not null")
    return labels.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(max(labels.count(), 1))) < training_rows)


def fit(labelled: DataFrame, id_col: str, training_rows: int = TRAINING_ROWS, seed: int = 7) -> Model:
    """Fit on ``labelled(id, stats, label)`` with label 0 or 1.

    About ``training_rows`` rows, chosen by a hash of the id, are used. Rows with a null label are
    ignored. Without labels every score is 0.5; with a single label value it is that value.
    """
    labelled = materialize(labelled.where("label is not null").select(id_col, "stats", "label"))
    column = F.col("stats")
    moments = labelled.agg(
        F.count("*"),
        *[F.avg(column[i]) for i in range(N_STATISTICS)],
        *[F.stddev_pop(column[i]) for i in range(N_STATISTICS)],
    ).first()
    n, values = moments[0], np.array([x or 0.0 for x in moments[1:]])
    mean, scale = values[:N_STATISTICS], np.maximum(values[N_STATISTICS:], 1e-6)
    random = np.random.default_rng(seed)
    directions = random.normal(size=(N_STATISTICS, FEATURES)) / math.sqrt(N_STATISTICS)
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    model = Model(mean, scale, directions, phases, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not n:
        return model

    chosen = labelled.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(n)) < training_rows)
    aside = F.pmod(F.xxhash64(F.lit(seed + 1), id_col), F.lit(4)) == 0
    sums = -(-min(n, training_rows) // ROWS_PER_SUM)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, np.asarray(batch.column(1), float)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = chosen.where(~aside).select("stats", "label").repartition(sums).mapInArrow(normal_equations, "total binary")
    # One matrix of fixed size for every ROWS_PER_SUM of the bounded training rows.
    total = sum(np.frombuffer(row[0]).reshape(FEATURES + 1, -1) for row in parts.collect())
    penalty = RIDGE * max(total[-1, FEATURES], 1.0) * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + penalty, total[:, -1]))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.raw(_matrix(batch.column(0)))), batch.column(1).cast(pa.float64())], ["raw", "label"]
            )

    held = chosen.where(aside).select("stats", "label").mapInArrow(raw_scores, "raw double, label double")
    held = materialize(held)
    if held.isEmpty():
        return model._replace(steps=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    return model._replace(steps=curve.boundaries.toArray(), chances=curve.predictions.toArray())


def score(stats: DataFrame, model: Model, id_col: str = "doc_id") -> DataFrame:
    """``(id, score)``: the chance, from 0 to 1, that a document is of good quality."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.score(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), scores], [id_col, "score"])

    kind = stats.schema[id_col].dataType.simpleString()
    return stats.select(id_col, "stats").mapInArrow(scored, f"`{id_col}` {kind}, score double")


def keep_good(docs: DataFrame, model: Model, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns, without a shuffle."""
    at = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.array([statistics(text) for text in utf8(batch.column(at))])
                yield batch.filter(pa.array(model.score(stats) >= least))

    return docs.mapInArrow(good, docs.schema)
