"""Removing passages of words that occurred earlier, by level-wise doubling.

Windows of half the wanted length are looked at first.  Only where such a
window is repeated is it extended to twice its length and compared again; where
nothing survives, nothing longer is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import unpacked
from airq.llm.repeats import DOCUMENT, by_document, covered, keyed, original_id, packed, repeated_runs, window_codes, word_symbols
from airq.llm.tables import written

WINDOW = 20


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept`, the words that stay, joined by single spaces.

    A word goes if it lies in `window` consecutive words that also start
    earlier: in a document with a smaller id, or further up in the same one.
    Null and empty texts have no words; a null id comes before all others.
    Rows that repeat both id and text are one document and get equal results.
    """
    texts = keyed(docs)
    runs = repeated_runs(texts, word_symbols, window, window // 2)
    packed_texts = packed(texts)
    whole = runs.where(~F.col("is_first")).select(*DOCUMENT, "start", "n")

    # Runs that share an anchor but differ elsewhere: their windows are extended to full length one by one.
    undecided = runs.where(F.col("is_first") & (F.col("kinds") > 1))
    windows = written(window_codes(packed_texts, undecided, word_symbols, window))
    place = F.struct(*DOCUMENT, "start")
    first = windows.groupBy("code").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    single = windows.join(first, "code").where(place > F.col("first")).select(*DOCUMENT, "start", F.lit(1).cast("long").alias("n"))

    marks = by_document(whole.unionByName(single), "start", "n")
    return packed_texts.join(marks, DOCUMENT, "left").mapInArrow(_kept(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string").withColumn("doc_id", original_id())


def _kept(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().split()
                gone = 0
                if spans.is_valid:
                    low, n = (spans.values.field(c).to_numpy() for c in ("start", "n"))
                    flags = covered(len(words), low, low + n - 1 + window)
                    gone = int(flags.sum())
                    words_left = [word for word, flag in zip(words, flags.tolist(), strict=True) if not flag]
                else:
                    words_left = words
                n_words.append(len(words))
                n_removed.append(gone)
                kept.append(b" ".join(words_left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return keep
