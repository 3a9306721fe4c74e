"""Similarity digests from a text's most improbable byte windows.

Every window of 64 bytes is ranked by its information content under the byte
frequencies of the corpus.  Windows that are the rarest of most neighbourhoods
they lie in are a text's features.  Features go, in order, into a chain of Bloom
filters, and two texts are alike as far as their filters share more bits than
chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import BYTE_CODE, mixed, prefix_hashes, slices, sliding_minima, span_hashes, text_bytes

WINDOW = 64
#: Neighbouring windows among which the rarest wins, and the wins that make a feature.
NEIGHBOURS, WINS = 64, 8
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
#: Bytes put after each text, so that short ones have windows too.
PADDING = WINDOW + NEIGHBOURS - 2


def byte_information(docs: DataFrame) -> np.ndarray:
    """Information of each byte value in sixteenths of a bit, from its frequency in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in slices(batches):
            total += np.bincount(text_bytes(batch.column("text"))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    found = docs.select("text").mapInArrow(count, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    n = np.ones(256)
    n[found["byte"]] += found["n"]
    information = np.round(-16 * np.log2(n / n.sum())).astype(np.int64)
    information[0] = 0  # the padding
    return information


def bloom_chains(texts: list[bytes], information: np.ndarray) -> list[np.ndarray]:
    """For each text its Bloom filters, one row of 64-bit words each; an empty text has none."""
    sizes = np.array([len(t) for t in texts], np.int64)
    padded = np.where(sizes > 0, sizes + PADDING, 0)
    data = np.frombuffer(b"".join(t + bytes(PADDING) for t in texts if t), np.uint8)
    if not len(data):
        return [np.empty((0, FILTER_BITS // 64), np.uint64) for _ in texts]
    ends = np.cumsum(padded)
    at = np.arange(len(data) - WINDOW + 1)
    codes = mixed(span_hashes(prefix_hashes(BYTE_CODE[data]), at, at + WINDOW))
    sums = np.concatenate([[0], np.cumsum(information[data])])
    rarity = (sums[WINDOW:] - sums[:-WINDOW]).astype(np.uint64)
    # Ordered by rarity, then by hash, then by place: the smallest of these keys is the rarest window.
    keys = ((np.uint64(0xFFFF) - np.minimum(rarity, np.uint64(0xFFFF))) << np.uint64(48)) | (codes >> np.uint64(48) << np.uint64(32)) | at.astype(np.uint64)
    winner = (sliding_minima(keys, NEIGHBOURS) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(winner), bool)  # neighbourhoods that lie in one text
    text = np.repeat(np.arange(len(texts)), padded)[: len(winner)]
    inside[:] = np.arange(len(winner)) + PADDING < ends[text]
    wins = np.bincount(winner[inside], minlength=len(data))
    chosen = np.flatnonzero(wins >= WINS)
    owner = np.searchsorted(ends, chosen, "right")
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    filters = -(-np.diff(first) // FILTER_FEATURES)
    base = np.cumsum(filters) - filters
    place = base[owner] + (np.arange(len(chosen)) - first[owner]) // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(FEATURE_BITS):
        bits[place, (codes[chosen] >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.split(np.packbits(bits, axis=1).view(np.uint64), np.cumsum(filters)[:-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common bits beyond chance, from 0 to 1: each filter of the shorter chain with its best match in the other."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    bits = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = weight = 0.0
    for own in a:
        n = int(np.bitwise_count(own).sum(dtype=np.int64))
        chance = n * bits / FILTER_BITS
        common = np.bitwise_count(b & own).sum(axis=1, dtype=np.int64)
        total += n * max(0.0, float(((common - chance) / np.maximum(np.minimum(n, bits) - chance, 1e-9)).max()))
        weight += n
    return min(1.0, total / weight)


def digest(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()
