"""Finding long repeated passages without comparing every position.

Each window of `window` symbols (words or bytes) holds several shorter windows
of `core` symbols; the one with the smallest hash is its anchor.  Equal windows
have equal anchors at equal places, so a window can only be repeated if its
anchor is.  Neighbouring windows mostly share their anchor: such a run is one
row, a small part of the positions, and runs whose anchor occurs once are
dropped before anything else is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airq.llm.arrays import (
    BYTE_CODE, mixed, pack, prefix_hashes, ranges, slices, sliding_minima, span_hashes, text_bytes, unpacked, word_hashes, word_spans,
)
from airq.llm.tables import written

HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0x00000000FFFFFFFF)
#: A row of the table of documents; twins share an id but not the text.
DOCUMENT = ["doc_id", "twin"]
NULL_ID = -(2**63)
#: Bits for the number of windows in a run and for the anchor's distance, so windows have fewer than 4,096 symbols.
RUN_BITS = 12

#: Symbols whose windows are looked at together: each takes over a hundred bytes of memory then.
PIECE_SYMBOLS = 1 << 19

#: From a text column to its symbols, the code of each kind of symbol (or none if symbols are codes), and the offsets of its rows.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray | None, np.ndarray]]


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, None, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(data, offsets)
    return word_hashes(data, starts, ends), None, words


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return data, BYTE_CODE, offsets


def codes_of(symbols: np.ndarray, kinds: np.ndarray | None) -> np.ndarray:
    return symbols if kinds is None else kinds[symbols]


def pieces(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Rows together, and long rows in parts that hold each window once: (first row, start in it, offsets of the piece).

    Parts are counted from a row's own start, so copies of a text are cut alike.
    """
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_SYMBOLS, "right")) - 1)
        length = int(offsets[row + 1] - offsets[row])
        if length <= PIECE_SYMBOLS:
            yield row, 0, offsets[row : last + 1]
            row = last
            continue
        for start in range(0, max(1, length - window + 1), PIECE_SYMBOLS):
            yield row, start, offsets[row] + np.array([start, min(length, start + PIECE_SYMBOLS + window - 1)])
        row += 1


def keyed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `twin` and `text`; null ids come as the smallest id, and rows that repeat id and text are one document."""
    return docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), F.hash("text").alias("twin"), "text")


def packed(texts: DataFrame) -> DataFrame:
    """`keyed` documents with compressed texts, for joins that move them."""
    return texts.mapInArrow(pack, "doc_id bigint, twin int, packed binary")


def runs_of(codes: np.ndarray, offsets: np.ndarray, window: int, core: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: row, hashes of the anchor and of all symbols covered, and in one
    number the first window, how many there are, and how far the anchor is from the first."""
    prefix = prefix_hashes(codes)
    empty = np.empty(0, np.int64)
    if len(codes) < window:
        return {"row": empty, "run": empty, "anchor": empty, "span": empty}
    at = np.arange(len(codes) - core + 1)
    halves = mixed(span_hashes(prefix, at, at + core))
    chosen = (sliding_minima((halves & HIGH) | at.astype(np.uint64), window - core + 1) & LOW).astype(np.int64)
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    row = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - window + 1, 0))
    anchors = chosen[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(starts)))
    low, anchor, row = starts[first], anchors[first], row[first]
    span = span_hashes(prefix, low, low + n - 1 + window) + mixed(((anchor - low) * window + n).astype(np.uint64))
    run = ((low - offsets[row]) << 2 * RUN_BITS) | (n << RUN_BITS) | (anchor - low)
    return {"row": row, "run": run, "anchor": halves[anchor].view(np.int64), "span": mixed(span).view(np.int64)}


def repeated_runs(docs: DataFrame, symbols: Symbols, window: int, core: int) -> DataFrame:
    """Runs whose anchor occurs more than once in the corpus: place (`doc_id`, `twin`, `start`), `n` windows, `lead` to the `anchor`.

    `equal` is the number of equal runs, `is_first` marks the first of them, and
    `kinds` is the number of different runs with the same anchor.
    """

    def find(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                held, kinds, offsets = symbols(batch.column("text"))
                for first, start, part in pieces(offsets, window):
                    found = runs_of(codes_of(held[part[0] : part[-1]], kinds), part - part[0], window, core)
                    found["run"] += start << 2 * RUN_BITS
                    row = pa.array(first + found["row"])
                    arrays = [batch.column(c).take(row) if c in DOCUMENT else pa.array(found[c]) for c in columns]
                    yield pa.RecordBatch.from_arrays(arrays, columns)

        return run

    def table(columns: list[str]) -> DataFrame:
        fields = [docs.schema[c] if c in DOCUMENT else StructField(c, LongType()) for c in columns]
        return docs.mapInArrow(find(columns), StructType(fields))

    again = table(["anchor"]).groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    runs = written(table(["anchor", "span", *DOCUMENT, "run"]).join(again, "anchor", "left_semi"))
    place = F.struct(*DOCUMENT, "run")
    classes = runs.groupBy("anchor", "span").agg(F.min(place).alias("first"), F.count("*").alias("equal"))
    kinds = classes.groupBy("anchor").agg(F.count("*").alias("kinds"))
    classes = classes.join(kinds, "anchor").where("equal > 1 OR kinds > 1")
    part = lambda shift: F.shiftright("run", shift).bitwiseAND(F.lit((1 << RUN_BITS) - 1))
    return runs.join(classes, ["anchor", "span"]).select(
        "anchor", *DOCUMENT, F.shiftright("run", 2 * RUN_BITS).alias("start"), part(RUN_BITS).alias("n"), part(0).alias("lead"),
        (place == F.col("first")).alias("is_first"), "equal", "kinds",
    )


def window_codes(packed_texts: DataFrame, spans: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """`code`, a hash of all its symbols, and the place of every single window in the given runs."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            held, kinds, offsets = symbols(batch.column("text"))
            prefix = prefix_hashes(codes_of(held, kinds))
            runs = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            low, n = (runs.flatten().field(c).to_numpy() for c in ("start", "n"))
            start, row = ranges(low, n), np.repeat(row, n)
            at = start + offsets[row]
            code = mixed(span_hashes(prefix, at, at + window)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code), *(batch.column(c).take(pa.array(row)) for c in DOCUMENT), pa.array(start)], ["code", *DOCUMENT, "start"])

    return packed_texts.join(by_document(spans, "start", "n"), DOCUMENT).mapInArrow(extend, "code bigint, doc_id bigint, twin int, start bigint")


def by_document(spans: DataFrame, *columns: str | Column) -> DataFrame:
    """The spans of each document as one sorted array; a document's length bounds it."""
    return spans.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("spans"))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions that at least one span covers."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def original_id() -> Column:
    """The id as it was, from a table of `keyed` documents."""
    return F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id")
