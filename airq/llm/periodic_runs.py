"""Finding stretches of text that repeat themselves with a fixed period.

Periods are searched by octave.  For the periods from S to 2S a text is cut into
tiles of S words.  A stretch with such a period that goes round four times holds
two whole tiles at least, which agree with the words one period further on; how
far that agreement reaches to either side of the tile is read from the words
themselves.  Such fragments are merged by document and period.  Every octave
looks at each word about once, so the work grows with n log n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.arrays import mixed, prefix_hashes, ranges, slices, span_hashes, unpacked
from airq.llm.repeats import DOCUMENT, covered, keyed, original_id, packed, word_symbols

#: Rounds and words that make a run.
LEAST_ROUNDS, LEAST_WORDS = 4, 6
#: Texts with more characters are cut into pieces that are searched in several tasks, a piece by octaves.
LONG_TEXT = 16_000_000
PIECE_WORDS = 1 << 20

FRAGMENT = "doc_id bigint, twin int, period bigint, low bigint, high bigint"


def find_runs(docs: DataFrame, least_rounds: int = LEAST_ROUNDS, least_words: int = LEAST_WORDS, long_text: int = LONG_TEXT, piece_words: int = PIECE_WORDS) -> DataFrame:
    """`doc_id`, `twin`, `start`, `length`, `period` of every run in the words of `keyed` documents.

    A run is a longest stretch of words that equal those one period before, for its smallest period, with at least
    `least_rounds` periods and `least_words` words.
    """
    whole = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= long_text).mapInArrow(_search_texts(least_rounds), FRAGMENT)
    pieces = docs.where(F.length("text") > long_text).mapInArrow(_cut(piece_words), "doc_id bigint, twin int, start bigint, low bigint, high bigint, codes binary")
    found = whole.unionByName(pieces.repartition(*DOCUMENT, "start", "low").mapInArrow(_search_pieces, FRAGMENT))

    # Fragments of a stretch overlap or touch, so a new one starts where a gap follows all that began before.
    series = Window.partitionBy(*DOCUMENT, "period").orderBy("low", "high")
    reached = F.max("high").over(series.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        found.withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int")).withColumn("stretch", F.sum("new").over(series))
        .groupBy(*DOCUMENT, "period", "stretch").agg(F.min("low").alias("start"), F.max("high").alias("high"))
        .withColumn("length", F.col("high") - F.col("start") + F.col("period"))
    )
    enough = F.col("length") >= F.greatest(F.lit(least_words), least_rounds * F.col("period"))
    return stretches.where(enough).select(*DOCUMENT, "start", "length", "period")


def collapse_runs(docs: DataFrame, **limits: int) -> DataFrame:
    """`doc_id`, `n_words`, `runs` (start, period, length; in order) and `collapsed`: the words, joined by single spaces, less all but the first round of each run.

    Null and empty texts have no words and no runs.  Rows that repeat id and text get equal results; null ids stay.
    """
    texts = keyed(docs)
    runs = find_runs(texts, **limits).groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    out = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,period:bigint,length:bigint>>, collapsed string"
    return packed(texts).join(runs, DOCUMENT, "left").mapInArrow(_collapse, out).withColumn("doc_id", original_id())


def fragments(codes: np.ndarray, offsets: np.ndarray, low: int, high: int, least_rounds: int) -> dict[str, np.ndarray]:
    """Where words equal those one period on, over a tile at least: row, period, and the first and end position, for periods from `low` to 2 * `high` - 1."""
    prefix, length = prefix_hashes(codes), np.diff(offsets)
    found = [np.empty((4, 0), np.int64)]
    size = low
    while size <= high and len(rows := np.flatnonzero(length >= least_rounds * size)):
        n_tiles = length[rows] // size - 1
        row, begin = np.repeat(rows, n_tiles), ranges(np.zeros(len(rows), np.int64), n_tiles) * size
        begin += offsets[row]
        tiles = span_hashes(prefix, at := np.arange(len(codes) - size + 1), at + size)
        for part in range(0, len(begin), step := max(1, (1 << 20) // size)):
            first = begin[part : part + step]
            tile, period = np.nonzero(tiles[first][:, None] == tiles[np.minimum(first[:, None] + size + np.arange(size), len(tiles) - 1)])
            period += size
            inside = first[tile] + period + size <= offsets[row[part + tile] + 1]
            tile, period = part + tile[inside], period[inside]
            basic = _is_basic(prefix, begin[tile], period)
            found.append(_extended(codes, offsets, row[tile[basic]], begin[tile[basic]], period[basic], size))
        size *= 2
    row, period, start, end = _merged(np.concatenate(found, axis=1))
    return {"row": row, "period": period, "low": start - offsets[row], "high": end - offsets[row]}


def _is_basic(prefix: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the first `period` words are no repetition of a shorter part, so that the period is the smallest."""
    basic, factors = np.ones(len(start), bool), _smallest_factors(int(period.max(initial=1)))
    rest = period.copy()
    while len(open_ := np.flatnonzero(basic & (rest > 1))):
        factor = factors[rest[open_]]
        part, at = period[open_] // factor, start[open_]
        end = at + period[open_]
        basic[open_] = span_hashes(prefix, at, end - part) != span_hashes(prefix, at + part, end)
        rest[open_] //= factor
    return basic


def _smallest_factors(most: int) -> np.ndarray:
    factors = np.arange(most + 1)
    for n in range(2, int(most**0.5) + 1):
        if factors[n] == n:
            multiples = factors[n * n :: n]
            multiples[multiples == np.arange(n * n, most + 1, n)] = n
    return factors


def _extended(codes: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Row, period, first and end position of the agreement around each tile, up to one tile further on either side."""
    out = [np.empty((4, 0), np.int64)]
    for part in range(0, len(row), step := max(1, (1 << 20) // (3 * size))):
        r, at, p = (x[part : part + step] for x in (row, start, period))
        place = at[:, None] + np.arange(-size, 2 * size)
        valid = (place >= offsets[r, None]) & (place + p[:, None] < offsets[r + 1, None])
        place = np.where(valid, place, 0)
        differs = ~(valid & (codes[place] == codes[np.where(valid, place + p[:, None], 0)]))
        ends = lambda side: np.where(side.any(axis=1), side.argmax(axis=1), size)
        left, right = ends(differs[:, :size][:, ::-1]), ends(differs[:, 2 * size :])
        true = ~differs[:, size : 2 * size].any(axis=1)  # equal hashes of different words don't count
        out.append(np.stack([r, p, at - left, at + size + right])[:, true])
    return np.concatenate(out, axis=1)


def _merged(found: np.ndarray) -> np.ndarray:
    """Join fragments of one row and period that overlap or touch."""
    row, period, start, end = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    if not len(row):
        return found
    # Tiles follow each other evenly and reach one tile to either side, so the fragment before reaches furthest.
    new = np.append(True, (row[1:] != row[:-1]) | (period[1:] != period[:-1]) | (start[1:] > end[:-1]))
    first = np.flatnonzero(new)
    return np.stack([row[first], period[first], start[first], np.maximum.reduceat(end, first)])


def _rows(batch: pa.RecordBatch, found: dict[str, np.ndarray]) -> pa.RecordBatch:
    row = pa.array(found["row"])
    return pa.RecordBatch.from_pydict({**{c: batch.column(c).take(row) for c in DOCUMENT}, **{c: pa.array(found[c]) for c in ("period", "low", "high")}})


def _search_texts(least_rounds: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, offsets = word_symbols(batch.column("text"))
            found = fragments(codes, offsets, 1, len(codes), least_rounds)
            enough = found["high"] - found["low"] >= (least_rounds - 1) * found["period"]  # nothing can follow from another task
            yield _rows(batch, {name: column[enough] for name, column in found.items()})

    return search


def _cut(piece_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of long texts: one set for all octaves up to a sixteenth of a piece, and larger ones for each octave above."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, _, offsets = word_symbols(batch.column("text"))
            for row in range(batch.num_rows):
                text = codes[offsets[row] : offsets[row + 1]]
                low, high = 1, max(1, piece_words // 16)
                while low == 1 or 4 * low <= len(text):
                    step = max(piece_words, 4 * high)
                    for start in range(0, len(text), step):
                        begin = max(0, start - high)
                        piece = text[begin : start + step + 5 * high].tobytes()
                        columns = {**{c: batch.column(c).slice(row, 1) for c in DOCUMENT}, "start": [begin], "low": [low], "high": [high], "codes": pa.array([piece], pa.binary())}
                        yield pa.RecordBatch.from_pydict(columns)
                    low = high = 2 * high

    return cut


def _search_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, low, high = (batch.column(c)[row].as_py() for c in ("start", "low", "high"))
            codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint64)
            found = fragments(codes, np.array([0, len(codes)]), low, high, 2)
            yield _rows(batch.slice(row, 1), found | {"low": found["low"] + start, "high": found["high"] + start})


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in unpacked(batches):
        n_words, kept = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = text.as_py().split()
            n_words.append(len(words))
            if runs.is_valid:
                start, length, period = (runs.values.field(c).to_numpy() for c in ("start", "length", "period"))
                again = covered(len(words), start + period, start + length)
                words = [word for word, flag in zip(words, again.tolist(), strict=True) if not flag]
            kept.append(b" ".join(words).decode())
        runs = batch.column("runs").fill_null([])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), runs, pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
