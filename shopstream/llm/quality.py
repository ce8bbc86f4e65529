"""Text quality by a factorisation machine.

Features are hashed words, binned structure statistics and binned metadata. The
machine weighs each feature and, through low-rank vectors, each pair of features;
the pairs are scored in linear time, since the sum over pairs is half of the square
of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm import documents
from shopstream.llm.words import sums, word_hashes

WORDS = 1 << 14
BINS = 24
_CLASSES = {"upper": (65, 91), "lower": (97, 123), "digit": (48, 58), "line": (10, 11),
            "space": (32, 33), "mark": (33, 48), "sign": (58, 65), "bar": (91, 97),
            "brace": (123, 127), "beyond": (128, 256)}
N_STATISTICS = len(_CLASSES) + 3
_SPARSE = "doc_id bigint, label double, features array<int>"


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(feature numbers, values, features per text)``.

    The distinct words of a text share a total square of one, and each statistic
    has the value one in the feature of its bin. A null has a bin of its own.
    """
    hashes, n_words = word_hashes(texts)
    n = len(n_words)
    text = np.repeat(np.arange(n), n_words)
    distinct = np.unique(text * WORDS + (hashes >> np.uint64(50)).astype(np.int64))
    n_distinct = np.bincount(distinct // WORDS, minlength=n)
    data, sizes = documents.joined_bytes(texts), np.diff(documents.offsets(texts))
    statistics = [sums(((data >= low) & (data < high)).astype(np.int64), sizes)
                  / np.maximum(sizes, 1) for low, high in _CLASSES.values()]
    statistics += [n_distinct / np.maximum(n_words, 1), n_words / np.maximum(sizes, 1)]
    bins = [np.minimum(np.sqrt(s) * (BINS - 1), BINS - 2).astype(np.int64) for s in statistics]
    for values in (pa.array(sizes), *metadata):
        known = values.is_valid().to_numpy(zero_copy_only=False)
        level = np.log2(np.maximum(values.cast(pa.float64()).fill_null(0).to_numpy(
            zero_copy_only=False), 0) + 1)
        bins.append(np.where(known, np.minimum(level, BINS - 2).astype(np.int64), BINS - 1))
    width = len(bins)
    extra = np.stack(bins, axis=1) + WORDS + np.arange(width) * BINS
    counts = n_distinct + width
    ends = np.cumsum(counts)
    number = np.empty(ends[-1] if n else 0, dtype=np.int64)
    value = np.ones(len(number))
    place = (ends[:, None] - width + np.arange(width)).ravel()
    number[place] = extra.ravel()
    is_word = np.ones(len(number), dtype=bool)
    is_word[place] = False
    number[is_word] = distinct % WORDS
    value[is_word] = np.repeat(1 / np.sqrt(np.maximum(n_distinct, 1)), n_distinct)
    return number, value, counts


@dataclass
class FactorisationMachine:
    """``bias``, ``weights`` (one per feature) and ``factors`` (one vector per feature)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, number: np.ndarray, value: np.ndarray, counts: np.ndarray):
        """The score of each text before the logistic function, and its summed vector."""
        starts = np.cumsum(counts) - counts
        scaled = self.factors[number] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total ** 2).sum(axis=1) - np.add.reduceat((scaled ** 2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[number] * value, starts) + pairs / 2, total

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, size: int, rank: int = 8,
            epochs: int = 12, rate: float = 0.1, decay: float = 1e-4):
        """AdaGrad on the logistic loss over mini-batches of ``rows`` of feature numbers.
        Both labels weigh the same in all, however rare one is."""
        random = np.random.default_rng(7)
        machine = cls(0.0, np.zeros(size), random.normal(0, 0.01, (size, rank)))
        if not len(rows):
            return machine
        share = np.bincount(labels.astype(np.int64), minlength=2) / len(rows)
        weight = 0.5 / np.maximum(share, 0.01)[labels.astype(np.int64)]
        seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, rank), 1e-6), 1e-6
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // 64)):
                counts = np.array([len(rows[i]) for i in batch])
                number = np.concatenate([rows[i] for i in batch])
                word = number < WORDS
                text = np.repeat(np.arange(len(batch)), counts)
                value = np.where(word, 1 / np.sqrt(np.maximum(np.bincount(text, word), 1))[text], 1)
                margin, total = machine.margin(number, value, counts)
                error = (1 / (1 + np.exp(-margin)) - labels[batch]) * weight[batch] / len(batch)
                error = error[text]
                used, slot = np.unique(number, return_inverse=True)
                step = np.bincount(slot, error * value) + decay * machine.weights[used]
                pull = (error * value)[:, None] * (total[text]
                                                   - machine.factors[number] * value[:, None])
                turn = np.stack([np.bincount(slot, column) for column in pull.T], axis=1)
                turn += decay * machine.factors[used]
                seen_w[used] += step ** 2
                seen_v[used] += turn ** 2
                machine.weights[used] -= rate * step / np.sqrt(seen_w[used])
                machine.factors[used] -= rate * turn / np.sqrt(seen_v[used])
                slope = error[np.cumsum(counts) - counts].sum()
                seen_b += slope ** 2
                machine.bias -= rate * slope / np.sqrt(seen_b)
        return machine


def _with_metadata(docs: DataFrame, metadata: tuple[str, ...]) -> DataFrame:
    documents.ship_package(docs.sparkSession.sparkContext.applicationId)
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        *(F.col(name).cast("double").alias(f"meta_{i}") for i, name in enumerate(metadata)))


def _metadata(part: pa.RecordBatch) -> list[pa.Array]:
    return [part.column(name) for name in part.schema.names if name.startswith("meta_")]


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in documents.slices(batches):
        number, _, counts = features(part.column("text"), _metadata(part))
        ends = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("label"),
             pa.ListArray.from_arrays(ends, pa.array(number.astype(np.int32)))],
            names=["doc_id", "label", "features"])


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",),
          most_rows: int = 12_000) -> FactorisationMachine:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The fit uses ``most_rows`` labelled documents at most, those with the least hash of
    their id, and only their feature numbers reach the driver. Null labels teach nothing.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
              .agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = (_with_metadata(docs, metadata).join(F.broadcast(sample), "doc_id")
            .mapInArrow(_sparse, _SPARSE).toPandas().sort_values("doc_id"))
    size = WORDS + BINS * (N_STATISTICS + len(metadata))
    return FactorisationMachine.fit(rows["features"].tolist(), rows["label"].to_numpy(), size)


def score(docs: DataFrame, machine: FactorisationMachine,
          metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``doc_id, score``: how likely each document is of quality 1, from 0 to 1.

    Null texts score as empty ones. Without labels to learn from, all score 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in documents.slices(batches, 1 << 20):
            margin, _ = machine.margin(*features(part.column("text"), _metadata(part)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))],
                names=["doc_id", "score"])

    return _with_metadata(docs, metadata).mapInArrow(run, "doc_id bigint, score double")
