"""A quality score from document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text.  The normal equations of a ridge regression are summed partition by
partition, so the fit needs one pass over the labelled rows and a matrix of
fixed size.  Isotonic regression on rows the ridge has not seen turns its
output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from airq.llm.arrays import slices, text_bytes, word_hashes, word_spans
from airq.llm.tables import id_and_text, stored

#: Byte classes whose share of a text is a statistic.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|", b"#$%&*+/<=>@^_{}~\\[]", b"\"'()-", b" ", b"\n\r\t", bytes(range(128, 256))]
FEATURES = 400
#: Width of the Gaussian kernel in standard deviations of the statistics.
KERNEL_WIDTH = 5.0
RIDGE = 1e-3
CALIBRATION_BINS = 500
SEED = 7


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `stats`, an array of numbers that describe the whole text; a null text counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = pa.FixedSizeListArray.from_arrays(pa.array(_statistics(batch.column("text")).ravel()), len(CLASSES) + 7)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats.cast(pa.list_(pa.float64()))], ["doc_id", "stats"])

    schema = StructType([docs.schema["doc_id"], StructField("stats", ArrayType(DoubleType()))])
    return id_and_text(docs).mapInArrow(describe, schema)


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(words))

    def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])

    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words), 1)
    columns = []
    for members in CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(per_row(table[data], offsets) / n_bytes)
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    again = [np.zeros(len(hashes), bool) for _ in (1, 2)]
    again[0][1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    again[1][3:] = (pairs[2:] == pairs[:-2]) & (row[3:] == row[:-3])
    lengths = ends - starts
    columns += [
        per_row(new, words) / n_words / np.power(n_words, -0.1),
        *(per_row(flags, words) / n_words for flags in again),
        np.log1p(np.diff(words)),
        np.log1p(per_row(lengths, words) / n_words),
        per_row(lengths > 20, words) / n_words,
        per_row(lengths == 1, words) / n_words,
    ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.steps, self.levels)


def _summed(frame: DataFrame, partial, zero: np.ndarray) -> np.ndarray:
    """Sum of `partial(stats, label)` over all rows, added up in a tree of tasks."""

    def part(rows: Iterator) -> Iterator[np.ndarray]:
        total, held = zero, []
        for row in rows:
            held.append((row[0], row[1]))
            if len(held) == 4096:
                total, held = total + partial(*_matrix(held)), []
        yield total + partial(*_matrix(held)) if held else total

    return frame.select("stats", "label").rdd.mapPartitions(part).treeAggregate(zero, np.add, np.add)


def _matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to those of the bins (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts, strict=True):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + width]
    return np.concatenate([np.full(int(width), total / count) for total, count, width in blocks])


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every row of `statistics` with a `quality` label (0 or 1) in `labels`.

    Rows without a label or id are ignored; several labels of one id are
    averaged.  Without any labelled row every text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    rows = stored(statistics.join(known, "doc_id").withColumn("fold", F.abs(F.xxhash64("doc_id")) % 4))
    size = len(CLASSES) + 7
    n, *sums = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]), np.zeros(2 * size + 1))
    mean = np.array(sums[:size]) / max(n, 1)
    scale = np.sqrt(np.maximum(np.array(sums[size:]) / max(n, 1) - mean**2, 1e-8))
    random = np.random.default_rng(SEED)
    model = QualityModel(
        mean, scale, random.normal(size=(size, FEATURES)) / KERNEL_WIDTH, random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    if not n:
        return model

    def equations(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        z = model.features(stats)
        return z.T @ np.column_stack([z, label, np.ones(len(z))])

    held = rows.where("fold = 0")
    sums = _summed(rows.where("fold > 0"), equations, np.zeros((FEATURES + 1, FEATURES + 3)))
    weights = np.linalg.solve(sums[:, :-2] + RIDGE * max(sums[-1, -1], 1) * np.eye(FEATURES + 1) / FEATURES, sums[:, -2])
    edges = np.linspace(-0.5, 1.5, CALIBRATION_BINS + 1)

    def binned(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        at = np.clip(np.digitize(model.features(stats) @ weights, edges) - 1, 0, CALIBRATION_BINS - 1)
        return np.array([np.bincount(at, label, CALIBRATION_BINS), np.bincount(at, minlength=CALIBRATION_BINS)])

    totals, counts = _summed(held, binned, np.zeros((2, CALIBRATION_BINS)))
    full = counts > 0
    if not full.any():
        return QualityModel(mean, scale, model.directions, model.phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    middle = (edges[:-1] + edges[1:])[full] / 2
    return QualityModel(mean, scale, model.directions, model.phases, weights, middle, isotonic(totals[full], counts[full]))


def quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score`: the probability of label 1, from 0 to 1."""
    sent = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.score(stats))], ["doc_id", "score"])

    return statistics.mapInArrow(score, StructType([statistics.schema["doc_id"], StructField("score", DoubleType())]))


def keep_scored(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores at least `least`."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(sent.value.score(_statistics(batch.column("text"))) >= least))

    return docs.mapInArrow(keep, docs.schema)
