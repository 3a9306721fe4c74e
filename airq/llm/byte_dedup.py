"""Removing byte strings that occur more than once, by a hash-compared suffix sort.

Runs of windows whose anchor occurs once cannot be repeated and are dropped
early.  Runs that are equal as a whole need no further look.  What is left,
one run of each kind, meets the other runs with its anchor in one task, where
its suffixes are sorted: a string is repeated if its neighbour in that order
agrees with it over the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import ranges, text_bytes, unpacked
from airq.llm.repeats import DOCUMENT, by_document, byte_symbols, covered, keyed, original_id, packed, repeated_runs, window_codes
from airq.llm.suffixes import Suffixes
from airq.llm.tables import stored

WINDOW = 200
#: Length of the anchors.
CORE = 64
#: Runs sorted in one task, about.
RUNS_PER_TASK = 3_000
#: With more different runs than this, an anchor's windows are compared as rows, which spread over all tasks.
MOST_KINDS = 2_000

CONTEXT = "anchor bigint, doc_id bigint, twin int, start bigint, n bigint, lead bigint, context binary"


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` (removed stretches) and `kept`, the bytes that stay.

    A byte of the UTF-8 text goes if it lies in a string of `window` bytes that
    also starts anywhere else, in the same document or another.  Null and empty
    texts have no bytes.  Rows that repeat both id and text are two documents,
    so all of their longer strings go.
    """
    texts = keyed(docs)
    runs = repeated_runs(texts, byte_symbols, window, min(CORE, window // 2))
    packed_texts = packed(texts)
    whole = runs.where("equal > 1").select(*DOCUMENT, "start", "n")
    one_each = stored(runs.where(F.col("is_first") & (F.col("kinds") > 1)).drop("is_first", "equal"))

    crowded = window_codes(packed_texts, one_each.where(F.col("kinds") > MOST_KINDS), byte_symbols, window)
    again = crowded.groupBy("code").agg(F.count("*").alias("times")).where("times > 1").select("code")
    single = crowded.join(again, "code", "left_semi").select(*DOCUMENT, "start", F.lit(1).cast("long").alias("n"))

    few = one_each.where(F.col("kinds") <= MOST_KINDS)
    tasks = max(1, few.count() // RUNS_PER_TASK)
    contexts = packed_texts.join(by_document(few, "start", "n", "lead", "anchor"), DOCUMENT).mapInArrow(_contexts(window), CONTEXT)
    sorted_ = contexts.groupBy(F.pmod("anchor", F.lit(tasks))).applyInArrow(_repeated(window), "doc_id bigint, twin int, start bigint, n bigint")

    marks = by_document(whole.unionByName(single).unionByName(sorted_), "start", "n")
    out = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return packed_texts.join(marks, DOCUMENT, "left").mapInArrow(_kept(window), out).withColumn("doc_id", original_id())


def _contexts(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            data, offsets = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            start, n, lead, anchor = (spans.flatten().field(c).to_numpy() for c in ("start", "n", "lead", "anchor"))
            low, size = start + offsets[row], n - 1 + window
            edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
            context = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(data[ranges(low, size)])])
            ids = [batch.column(c).take(pa.array(row)) for c in DOCUMENT]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), *ids, pa.array(start), pa.array(n), pa.array(lead), context.cast(pa.binary())],
                ["anchor", *DOCUMENT, "start", "n", "lead", "context"],
            )

    return cut


def _repeated(window: int):
    def find(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, offsets = text_bytes(table["context"].chunk(0))
        n, lead, start = (table[c].to_numpy() for c in ("n", "lead", "start"))
        run = np.repeat(np.arange(len(n)), n)
        at = ranges(offsets[:-1], n)
        inside = at - offsets[run]
        # Equal windows have their anchor at the same distance, so only those are compared.
        group = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1][run] * (window + 1) + (lead[run] - inside)
        suffixes = Suffixes(data, window)
        order = suffixes.sort(at, group)
        one, next_ = order[:-1], order[1:]
        pair = np.flatnonzero((group[one] == group[next_]) & suffixes.agree(at[one], at[next_], window))
        pair = pair[suffixes.verified(at[one[pair]], at[next_[pair]])]
        repeated = np.zeros(len(at), bool)
        repeated[one[pair]] = repeated[next_[pair]] = True
        hits = np.flatnonzero(repeated)
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (np.diff(run[hits]) > 0)
        first = hits[new]
        lengths = np.diff(np.append(np.flatnonzero(new), len(hits)))
        source = run[first]
        return pa.table({**{c: table[c].take(pa.array(source)) for c in DOCUMENT}, "start": start[source] + inside[first], "n": lengths})

    return find


def _kept(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                gone = np.zeros(len(data), bool)
                if spans.is_valid:
                    low, n = (spans.values.field(c).to_numpy() for c in ("start", "n"))
                    gone = covered(len(data), low, low + n - 1 + window)
                n_bytes.append(len(data))
                n_removed.append(int(gone.sum()))
                n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return keep
