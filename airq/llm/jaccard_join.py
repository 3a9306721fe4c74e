"""Near-duplicate documents by an exact join on the Jaccard similarity of word shingles.

A document's shingles are dealt by hash into blocks, and the hashes in a block
are combined by exclusive or: a parity sketch.  Shingles that two documents
share cancel out, so each one that only one of them has changes one block at
most, and the number of blocks that differ is a lower bound for the number of
differing shingles.  Similar documents differ in few, so some blocks of theirs
must be equal.  Documents that share a block meet, and their whole shingle sets
are compared.  How many shingles may differ depends on the size, so each band
of sizes has its own number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.arrays import mixed, pack, ranges, shingles, slices, text_bytes, unpacked
from airq.llm.components import connected_components
from airq.llm.tables import row_key, stored

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Bands up to this size have more filled blocks than shingles may differ, so that an equal block is certain.
CERTAIN_SHINGLES = 85
#: In larger bands blocks hold more shingles, so that fewer unlike documents meet; a pair that just
#: reaches the similarity has so many equal blocks on average, and none with a chance below 1e-10.
EQUAL_BLOCKS = 24
#: Bounds of what meets in one task: documents and shingles of one part of a family.
PART_DOCUMENTS, PART_SHINGLES = 1_500, 1_000_000


@cache
def block_number(largest: int) -> int:
    """Blocks for a band whose largest sets have so many shingles."""
    if largest <= CERTAIN_SHINGLES:
        return largest // 2 + 1
    differing, blocks = largest * 2 * (100 - PERCENT) // (100 + PERCENT), 1
    while blocks * math.exp(-differing / blocks) < EQUAL_BLOCKS:
        blocks += 1
    return blocks


def sketch_blocks(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) of blocks such that any two similar rows have one in common.

    Band b takes rows of 2**b to 8/3 * 2**b shingles.  Any similar pair lies in
    one band, as the larger set has at most 4/3 of the smaller one's size.  In
    small bands a row gives its smallest block codes, one more than shingles may
    differ: the smallest equal one is among them.  If its shingles fill too few
    blocks, it gives all of these and each single shingle too: two such rows meet
    in a shingle, any other pair in a block.
    """
    sizes = np.diff(offsets)
    differing = sizes * (100 - PERCENT) // PERCENT
    top = np.frexp(np.maximum(sizes, 1))[1] - 1
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for shift in (0, 1):
        bands = top - shift
        fitting = (sizes > 0) & (bands >= 0) & (3 * sizes <= 8 * np.exp2(bands))
        for band in np.unique(bands[fitting]):
            own = np.flatnonzero(fitting & (bands == band))
            largest = 8 * 2 ** int(band) // 3
            blocks = block_number(largest)
            dealt = mixed(codes[ranges(offsets[own], sizes[own])])
            row = np.repeat(np.arange(len(own)), sizes[own])
            parity = np.zeros(len(own) * blocks, np.uint64)
            np.bitwise_xor.at(parity, row * blocks + (dealt % np.uint64(blocks)).astype(np.int64), mixed(dealt))
            full = np.flatnonzero(parity)
            holder, code = full // blocks, mixed(parity[full] + mixed(np.uint64(int(band) << 40) + (full % blocks).astype(np.uint64)))
            if largest > CERTAIN_SHINGLES:
                rows.append(own[holder])
                found.append(code)
                continue
            order = np.lexsort((code, holder))
            filled = np.bincount(holder, minlength=len(own))
            rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
            first = order[rank <= differing[own][holder]]
            single = (filled <= differing[own])[row]
            rows += [own[holder[first]], own[row[single]]]
            found += [code[first], dealt[single]]
    return np.concatenate(rows), np.concatenate(found)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their offsets by row, and a hash of each row's whole set."""
    codes, offsets = shingles(*text_bytes(texts), SHINGLE_WORDS)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(codes), dtype=np.uint64)])
    return codes, offsets, mixed(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, offsets, sets = _sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(np.diff(offsets)), pa.array(sets)], ["doc_id", "row_key", "n_shingles", "shingle_set"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, offsets, sets = _sets(batch.column("text"))
        row, code = sketch_blocks(codes, offsets)
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(sets[row])], ["block", "shingle_set"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in unpacked(batches):
        codes, offsets, sets = _sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(codes.astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(sets), lists], ["shingle_set", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_shingles` and `component_id`, the smallest id reachable over links.

    A document with fewer than five words has its whole word sequence as its
    only shingle.  Without words, or with a null text, it has none and is linked
    with nothing.  Equal shingle sets are looked at once, whatever their number.
    A row without an id carries links like any other.  `row_key` names the row
    and `group_key` its group, both never null.
    """
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    rows = stored(texts.mapInArrow(_describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key bigint, n_shingles bigint, shingle_set bigint"))
    edges = linked_sets(texts.select("row_key", "text"), rows)
    roots = connected_components(edges).select(F.col("node").alias("shingle_set"), "root")
    labelled = rows.join(roots, "shingle_set", "left").withColumn("root", F.coalesce("root", "shingle_set"))
    smallest = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_group = lambda group, own: F.when(F.col("n_shingles") > 0, F.col(group)).otherwise(F.col(own))
    return labelled.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", of_group("component_id", "doc_id").alias("component_id"), "row_key", of_group("root", "row_key").alias("group_key")
    )


def linked_sets(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Edges (a, b) between shingle sets whose components are those of all links."""
    same = Window.partitionBy("block")
    blocks = texts.select("text").mapInArrow(_sketch, "block bigint, shingle_set bigint")
    meeting = blocks.withColumn("family", F.min("shingle_set").over(same)).withColumn("last", F.max("shingle_set").over(same))
    families = stored(meeting.where("family < last").select("family", "shingle_set").distinct())

    chosen = rows.groupBy("shingle_set").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))
    needed = stored(chosen.join(families.select("shingle_set").distinct(), "shingle_set", "left_semi"))
    packed_texts = texts.mapInArrow(pack, "row_key bigint, packed binary")
    sets = packed_texts.join(needed.select("row_key"), "row_key", "left_semi").select("packed").mapInArrow(_members, "shingle_set bigint, shingles array<bigint>").dropDuplicates(["shingle_set"])

    # A large family is cut into parts, and every two parts meet in a task of their own.
    sized = families.join(needed.select("shingle_set", "n_shingles"), "shingle_set")
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n_shingles") / PART_SHINGLES))
    sized = sized.join(sized.groupBy("family").agg(parts.alias("parts")), "family").withColumn("part", F.pmod(F.xxhash64("shingle_set"), F.col("parts")))
    sized = sized.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = sized.select("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "shingle_set")
    return placed.join(sets, "shingle_set").groupBy("family", "low", "high").applyInArrow(_links, "a bigint, b bigint")


def shared_counts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of shingles that each two sets share: pair by pair for shingles of few sets, as matrix products for the others."""
    m = len(offsets) - 1
    row = np.repeat(np.arange(m), np.diff(offsets))
    order = np.argsort(codes, kind="stable")
    row, codes = row[order], codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    times = np.diff(np.append(first, len(codes)))
    shared = np.zeros((m, m), np.int32)
    for n in range(2, 7):
        sets = row[first[times == n][:, None] + np.arange(n)]
        for i in range(n):
            for j in range(i):
                np.add.at(shared, (sets[:, i], sets[:, j]), 1)
    common = np.flatnonzero(times > 6)
    for part in np.array_split(common, len(common) // 1024 + 1):
        matrix = np.zeros((m, len(part)), np.float32)
        matrix[row[ranges(first[part], times[part])], np.repeat(np.arange(len(part)), times[part])] = 1
        shared += np.tril(matrix @ matrix.T, -1).astype(np.int32)
    return shared + shared.T


def _links(table: pa.Table) -> pa.Table:
    lists = table["shingles"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    shared, size = shared_counts(lists.flatten().to_numpy(), offsets), np.diff(offsets)
    linked = (100 + PERCENT) * shared.astype(np.int64) >= PERCENT * (size[:, None] + size[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(len(size))
    while True:
        low = np.array([label[near].min() for near in linked])
        low = low[low]
        if (low == label).all():
            break
        label = low
    sets = table["shingle_set"].to_numpy()
    moved = np.flatnonzero(label != np.arange(len(size)))
    return pa.table({"a": sets[moved], "b": sets[label[moved]]})
