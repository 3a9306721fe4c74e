"""Log probabilities of texts under word counts backed by a subword lattice.

Word counts of the training documents give most of the probability.  What they
set aside for unseen words is shared out by the lattice, which can spell any
word.  Common words, whose number a share of all words bounds, go to every
task; the many rare ones meet their occurrences in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import LOWER, mixed, ranges, slices, text_bytes, word_hashes, word_spans
from airq.llm.subword_lattice import Lattice
from airq.llm.tables import stored

#: Words with at least this share of all words are common: a million at most.
COMMON_SHARE = 1e-6
#: Rounds in which the vocabulary's probabilities are fitted to the training words.
FITTING_ROUNDS = 1


#: Words handled together; those of one length share their steps.
WORDS_AT_ONCE = 100_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of WORDS_AT_ONCE or a little more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= WORDS_AT_ONCE:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets)
    return data, starts, ends, words, word_hashes(data, starts, ends)


def word_counts(texts: DataFrame) -> DataFrame:
    """`word`, `n` and `n_train` over all texts, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts, ends, words, codes = _words(batch)
            train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), np.diff(words))
            _, first, which, n = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            size = (ends - starts)[first]
            edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            word = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(data[ranges(starts[first], size)])])
            n_train = np.bincount(which, train, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([word, pa.array(n), pa.array(n_train)], ["word", "n", "n_train"])

    found = texts.select("text", "train").mapInArrow(count, "word string, n bigint, n_train bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))


def fitted(pieces: list[str], logs: np.ndarray, words: DataFrame) -> np.ndarray:
    """Log probabilities of the pieces after one round of expectation-maximisation over all distinct `words`."""
    sent = words.sparkSession.sparkContext.broadcast(Lattice(pieces, logs))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = sent.value, np.zeros(len(pieces))
        for batch in _joined(batches):
            total += lattice.expected_pieces(batch.column("word").to_pylist())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "times"])

    sums = words.select("word").mapInArrow(expect, "piece bigint, times double").groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
    times = np.full(len(pieces), 1e-3)
    times[sums["piece"]] += sums["times"]
    return np.log(times / times.sum())


def score_texts(docs: DataFrame, train: Column, pieces: list[str], logs: np.ndarray) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` (log10).

    Words and one end per document are the tokens.  `train` picks the documents
    to learn from; `base_score` adds one to every count, `score` is the model's.
    Null and empty texts consist of their end.
    """
    texts = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    counts = stored(word_counts(texts))
    ends = texts.where("train").count()
    sums = counts.agg(F.sum("n"), F.sum("n_train"), *(F.count_if(F.expr(f"n_train {which}")) for which in ("> 0", "= 1", "= 2"))).first()
    everything, n_train, kinds, once, twice = (x or 0 for x in sums)
    n_train, kinds = n_train + ends, kinds + (ends > 0)
    discount = (once + 0.5) / (once + 2 * twice + 1)
    for _ in range(FITTING_ROUNDS):
        logs = fitted(pieces, logs, counts.where("n_train > 0"))
    sent = docs.sparkSession.sparkContext.broadcast(Lattice(pieces, logs))

    def logs_of(n: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.log10((n + 1) / (n_train + kinds + 1))
        seen = np.log(np.maximum(n - discount, 1e-300) / max(n_train, 1))
        unseen = np.log(discount * max(kinds, 1) / max(n_train, 1)) + spelled
        return base, np.logaddexp(np.where(n > 0, seen, -np.inf), np.minimum(unseen, 0)) / np.log(10)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = sent.value
        for batch in _joined(batches):
            words, n = batch.column("word"), batch.column("n_train").to_numpy()
            data, offsets = text_bytes(words)
            code = word_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
            base, score = logs_of(n, lattice.log_probabilities(words.to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (code, (n > 0).astype(np.int64), base, score)], ["code", "known", "base", "score"])

    judged = "code bigint, known bigint, base double, score double"
    limit = max(1, everything * COMMON_SHARE)
    common = counts.where(F.col("n") >= limit).mapInArrow(judge, judged).toPandas().sort_values("code")
    table = docs.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("code", "known", "base", "score")))
    end = [float(x[0]) for x in logs_of(np.array([float(ends)]), np.array([-np.inf if ends else 0.0]))]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, *values = table.value
        for batch in slices(batches):
            _, _, _, words, code = _words(batch)
            code, row = code.view(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(words))
            at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            hit = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            known, base, score = (np.bincount(row[hit], v[at[hit]], batch.num_rows) for v in values)
            rare = row[~hit]
            rows, none = pa.array(np.concatenate([np.arange(batch.num_rows), rare])), np.zeros(len(rare))
            spread = mixed(batch.column("row").to_numpy().view(np.uint64)).view(np.int64)  # a document's own row needs no word
            columns = {
                "code": np.concatenate([spread, code[~hit]]),
                "tokens": np.concatenate([np.diff(words) + 1, none]).astype(np.int64),
                "known": np.concatenate([known + (ends > 0), none]).astype(np.int64),
                "base": np.concatenate([base + end[0], none]),
                "score": np.concatenate([score + end[1], none]),
            }
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in ("row", "doc_id")), *map(pa.array, columns.values())], ["row", "doc_id", *columns])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(look_up, f"row bigint, doc_id {id_type}, code bigint, tokens bigint, known bigint, base double, score double")
    rare = counts.where(F.col("n") < limit).mapInArrow(judge, judged).select("code", *(F.col(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    value = lambda c: F.sum(F.when(F.col("tokens") > 0, F.col(c)).otherwise(F.col(f"rare_{c}")))
    return (
        found.join(rare, "code", "left").groupBy("row", "doc_id")
        .agg(F.sum("tokens").alias("n_tokens"), value("known").alias("n_known"), value("base").alias("base_score"), value("score").alias("score"))
        .drop("row").withColumn("train_tokens", F.lit(n_train).cast("long"))
    )
