"""Texts of Arrow batches as NumPy arrays: bytes, words, rolling hashes and local minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Rows are handled in slices of about this many bytes of text, so memory does not follow the batch size.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 15
#: Hashing holds several 64-bit numbers for each byte, so it goes through longer texts in pieces of this size.
PIECE_BYTES = 1 << 19

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        row = np.full(max(n, SLICE_BYTES + 1), base)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:n]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about SLICE_BYTES of text (one row at least)."""
    for batch in batches:
        column = batch.column(text)
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + SLICE_BYTES, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, `text`, by `packed`: its compressed bytes behind their original length."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = ((t.as_py() or "").encode() for t in batch.column("text"))
        packed = [len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) if t else b"" for t in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], [*batch.schema.names[:-1], "packed"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put `text`, as bytes, in place of `packed`, in slices of about SLICE_BYTES."""
    codec = pa.Codec("zstd")
    for batch in batches:
        at, names = batch.schema.get_field_index("packed"), ["text" if n == "packed" else n for n in batch.schema.names]
        start, texts, size = 0, [], 0
        for row, value in enumerate(batch.column(at), 1):
            data = value.as_py()
            texts.append(codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True) if data else b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES or row == batch.num_rows:
                columns = batch.slice(start, row - start).columns
                columns[at] = pa.array(texts, pa.large_binary())
                yield pa.RecordBatch.from_arrays(columns, names)
                start, texts, size = row, [], 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each row's words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Sums of codes times powers of a base, modulo 2**64; `span_hashes` compares any two spans with them."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, low + PIECE_BYTES)))
        prefix = prefix_hashes(BYTE_CODE[data[low : ends[last - 1]]])
        out[first:last] = mixed(span_hashes(prefix, starts[first:last] - low, ends[first:last] - low))
        first = last
    return out


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of `width` neighbours."""
    have, low = 1, values
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each pair of start and count, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of `width` words of each row, A-Z lower-cased, as 48-bit hashes, and the offsets of each row's.

    A row with fewer words has all of them as its only run; without words it has none.
    """
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets)
    prefix = prefix_hashes(word_hashes(data, starts, ends))
    n_words = np.diff(words)
    n = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    row = np.repeat(np.arange(len(n)), n)
    at = ranges(words[:-1], n)
    size = np.minimum(n_words, width)[row]
    codes = mixed(span_hashes(prefix, at, at + size) + size.astype(np.uint64))
    keys = np.sort((row.astype(np.uint64) << np.uint64(48)) | (codes >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> np.uint64(48), np.arange(len(n) + 1).astype(np.uint64))
