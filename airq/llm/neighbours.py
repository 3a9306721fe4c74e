"""Walking through all documents in order of their ids, with the next one at hand."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_ID = -(2**63)
#: Documents in one stretch of the order, about, and the most stretches.
STRETCH, MOST_STRETCHES = 5_000, 10_000
#: Bytes of text handed over at once.
GROUP_BYTES = 3 << 20
CODEC = "zstd"

#: Gets (ids, texts, next texts) and returns the columns of the result.
Visit = Callable[[list[int | None], list[bytes], list[bytes]], dict[str, pa.Array]]


def with_next(docs: DataFrame, visit: Visit, schema: str) -> DataFrame:
    """Call `visit` on all documents by descending id, each with the text of the one after it; after the last comes the first.

    The order is cut into stretches at ids that occur, so each stretch needs just
    one document of the next, which is sent to both.  Texts travel compressed.
    Null ids come last, rows with equal ids in order of their texts' hashes, and
    null texts are empty.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("id"), F.xxhash64("text").alias("twin"), "text")
    n = ids.count()
    stretches = max(1, min(MOST_STRETCHES, n // STRETCH))
    shares = [k / stretches for k in range(1, stretches)]
    picked = ids.agg(F.max("id"), F.percentile_approx("id", shares, 100 * stretches) if shares else F.lit(None)).first()
    heads = np.unique(np.array([x for x in [picked[0], *(picked[1] or [])] if x is not None], np.int64))[::-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(CODEC)
        for batch in batches:
            own = batch.column("id").to_numpy()
            stretch = len(heads) - np.searchsorted(heads[::-1], own, "left") - 1
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            head = np.flatnonzero(own == heads[stretch])
            rows = pa.array(np.concatenate([np.arange(len(own)), head]))
            packed = pa.array([codec.compress(t, asbytes=True) if t else b"" for t in texts], pa.binary())
            columns = {
                "stretch": pa.array(np.concatenate([stretch, (stretch[head] - 1) % len(heads)])),
                "guest": pa.array(np.arange(len(rows)) >= len(own)),
                "id": batch.column("id").take(rows),
                "twin": batch.column("twin").take(rows),
                "size": pa.array([len(t) for t in texts], pa.int64()).take(rows),
                "packed": packed.take(rows),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, held, size = pa.Codec(CODEC), [], 0
        for batch in batches:
            for stretch, guest, own, n_bytes, packed in zip(*(batch.column(c).to_pylist() for c in ("stretch", "guest", "id", "size", "packed")), strict=True):
                held.append((stretch, guest, own, codec.decompress(packed, n_bytes, asbytes=True) if n_bytes else b""))
                size += n_bytes
                if size > GROUP_BYTES:
                    yield from visited(held)
                    held, size = held[-1:], 0
        yield from visited(held)

    def visited(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs = [(a[2], a[3], b[3]) for a, b in zip(held, held[1:], strict=False) if not a[1] and a[0] == b[0]]
        if pairs:
            own, texts, following = map(list, zip(*pairs, strict=True))
            yield pa.RecordBatch.from_pydict(visit([None if x == NULL_ID else x for x in own], texts, following))

    placed = ids.mapInArrow(place, "stretch bigint, guest boolean, id bigint, twin bigint, size bigint, packed binary")
    return placed.repartition(len(heads) or 1, "stretch").sortWithinPartitions("stretch", "guest", F.desc("id"), "twin").mapInArrow(walk, schema)
