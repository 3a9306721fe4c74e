"""The tree of shared beginnings of all conversations, and the text a cache of them would save.

Each turn becomes a 128-bit id.  Conversations are range-sharded by their whole
sequence of ids, so a shard holds neighbours of the total order and only the
nodes above its first and last conversation can reach into another shard.  A
shard sorts a padded matrix of turn ids; a column that changes between two rows
starts a new node at its depth and at all deeper ones.  Partial counts of the
nodes at the edges are then added up, less what two shards both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.tables import stored, written

#: Turns in one shard, about.
SHARD_TURNS = 500_000
#: Turns sorted together; longer conversations go on with the next ones, by themselves.
WIDTH = 8
#: What ends a conversation in the matrix: smaller than any id, so shorter ones come first.
END = np.iinfo(np.int64).min
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SHARD_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, "
    "parent_key binary, key binary, shard int, ends string, words_before bigint, words_here bigint, last_depth bigint"
)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0).

    `turns` has conv_id, turn, role and text; `conversations` may name ids that count although they have no turns.
    A node carries its smallest conversation, that of its parent, how many conversations begin with it, its children,
    the leaves below it, the words that storing its subtree once would save, and a hash of the ids that end there.
    Null turn numbers come first, equal ones in order of their hashes, and repeated rows are turns of their own.  A
    null role or text is empty.  Rows without conv_id are left out, and without conversations there is no node.  The
    turn ids of one conversation have to fit in a task's memory; its texts needn't.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ids = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    sequences = written(gathered.select(F.col("conv_id").cast("long"), ids.alias("ids"), F.col("turns.words").alias("words")))

    n_turns = sequences.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // shard_turns))
    ranged = sequences.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    nodes = written(ranged.mapInArrow(_shard_nodes, SHARD_NODE))

    edges = stored(_joined(nodes.where("key is not null")))
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = nodes.where("key is null and parent_key is not null").select(*NODE, "parent_key").unionByName(edges.drop("key"), allowMissingColumns=True)
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("key is null and parent_key is null").select(NODE).unionByName(below.select(NODE))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    conv = table["conv_id"].to_numpy()
    ids, words = (table[c].chunk(0) for c in ("ids", "words"))
    length, first = words.value_lengths().to_numpy().astype(np.int64), words.offsets.to_numpy()[:-1].astype(np.int64) - words.offsets[0].as_py()
    ids, words = ids.flatten().to_numpy().reshape(-1, 2), words.flatten().to_numpy().astype(np.int64)

    levels = _levels(conv, ids, words, first, length)
    for upper, lower in zip(levels[-2::-1], levels[:0:-1], strict=True):
        np.add.at(upper["children"], lower["parent"], 1)
        np.add.at(upper["leaves"], lower["parent"], np.maximum(lower["leaves"], lower["children"] == 0))
        np.add.at(upper["saved"], lower["parent"], lower["saved"])

    # The nodes above the first and the last conversation: {node: key} for each depth.
    edge: list[dict[int, bytes]] = [{} for _ in levels]
    for last in (False, True):
        path = _edge_path(levels, last)
        last_depth = len(path) - 1
        row = levels[last_depth]["row"][path[-1]]
        digest = hashlib.blake2b(digest_size=16)
        for depth, node in enumerate(path):
            if depth:
                digest.update(ids[first[row] + depth - 1].tobytes())
            edge[depth][int(node)] = digest.digest()

    shard = int(table["shard"][0].as_py())
    for depth, level in enumerate(levels):
        yield from _level_rows(levels, depth, edge, shard, last_depth, words, first)


def _levels(conv: np.ndarray, ids: np.ndarray, words: np.ndarray, first: np.ndarray, length: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The nodes of each depth in order of their turn ids: what they hold, and the conversations that end there."""

    def level(rows: np.ndarray, starts: np.ndarray, parent: np.ndarray, depth: int) -> dict[str, np.ndarray]:
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        ended = np.flatnonzero(length[rows] == depth)
        row, n = rows[starts], np.bincount(node, minlength=len(starts))
        said = words[first[row] + depth - 1] if depth else np.zeros(len(row), np.int64)
        zero = np.zeros(len(starts), np.int64)
        return {
            "row": row, "parent": parent, "n": n, "conv": np.minimum.reduceat(conv[rows], starts), "words": said, "saved": (n - 1) * said,
            "children": zero, "leaves": zero.copy(), "ended": conv[rows[ended]], "ended_at": np.searchsorted(node[ended], np.arange(len(starts) + 1)),
        }

    rows = np.argsort(conv, kind="stable")
    levels = [level(rows, np.zeros(1, np.int64), np.zeros(1, np.int64), 0)]
    node, depth = np.zeros(len(rows), np.int64), 0
    while (longer := length[rows] > depth).any():
        rows, node = rows[longer], node[longer]
        width = int(min(WIDTH, length[rows].max() - depth))
        at = depth + np.arange(width)
        present = at < length[rows, None]
        matrix = np.where(present[..., None], ids[np.where(present, first[rows, None] + at, 0)], END).reshape(len(rows), 2 * width)
        order = np.lexsort((conv[rows], *matrix.T[::-1], node))
        rows, node, matrix, present = rows[order], node[order], matrix[order], present[order]
        changed = np.append(True, node[1:] != node[:-1])
        for turn in range(width):
            changed[1:] |= (matrix[1:, 2 * turn : 2 * turn + 2] != matrix[:-1, 2 * turn : 2 * turn + 2]).any(axis=1)
            here = np.flatnonzero(present[:, turn])
            starts = np.flatnonzero(changed[here])
            levels.append(level(rows[here], starts, node[here[starts]], depth + turn + 1))
            node[here] = np.cumsum(changed[here]) - 1
        depth += width
    return levels


def _edge_path(levels: list[dict[str, np.ndarray]], last: bool) -> list[int]:
    """The nodes that begin the first or the last conversation: down the outermost children to where it ends."""
    path = [0]
    for upper, lower in zip(levels, levels[1:], strict=False):
        node = path[-1]
        if not upper["children"][node] or (not last and upper["ended_at"][node + 1] > upper["ended_at"][node]):
            break
        path.append(int(np.searchsorted(lower["parent"], node, "right") - 1 if last else np.searchsorted(lower["parent"], node)))
    return path


def _level_rows(levels: list[dict], depth: int, edge: list[dict[int, bytes]], shard: int, last_depth: int, words: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    level, n = levels[depth], len(levels[depth]["row"])
    ends = [""] * n
    for node in np.flatnonzero(np.diff(level["ended_at"])).tolist():
        ends[node] = ",".join(map(str, level["ended"][level["ended_at"][node] : level["ended_at"][node + 1]].tolist()))
    keys = [edge[depth].get(i) for i in range(n)] if edge[depth] else [None] * n
    above = edge[depth - 1] if depth else {}
    parent_keys = [above.get(i) for i in level["parent"].tolist()]
    parents = [None if key or not depth else int(c) for key, c in zip(parent_keys, levels[depth - 1]["conv"][level["parent"]], strict=True)] if depth else [None]
    here = [int(words[first[row] : first[row] + depth].sum()) if key else 0 for key, row in zip(keys, level["row"].tolist(), strict=True)]
    columns = {
        "conv_id": level["conv"], "depth": np.full(n, depth), "parent_conv_id": pa.array(parents, pa.int64()), "n_convs": level["n"], "n_children": level["children"],
        "n_leaves": np.maximum(level["leaves"], level["children"] == 0), "saved_tokens": level["saved"],
        "ends_sha256": pa.array([None if key else hashlib.sha256(e.encode()).hexdigest() for key, e in zip(keys, ends, strict=True)], pa.string()),
        "parent_key": pa.array(parent_keys, pa.binary()), "key": pa.array(keys, pa.binary()), "shard": np.full(n, shard, np.int32),
        "ends": pa.array([e if key else None for key, e in zip(keys, ends, strict=True)], pa.string()),
        "words_before": np.array(here) - np.where([key is not None for key in keys], level["words"], 0), "words_here": np.array(here), "last_depth": np.full(n, last_depth),
    }
    yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


def _joined(edges: DataFrame) -> DataFrame:
    """One row for each node at the edges of shards, from its parts.

    The last conversation of a shard and the first of the next share the nodes down to some depth.  Both shards
    counted those, so for each such pair a node has one child too many (unless they part there), one leaf too many if
    the last one ends where they part, and the words on the shared way below it too few times saved.
    """
    before = F.lag(F.struct("shard", "last_depth")).over(Window.partitionBy("key").orderBy("shard"))
    met = edges.withColumn("left", before).withColumn("pair", F.coalesce("left.shard", -1 - F.col("shard")))
    pair = Window.partitionBy("pair")
    met = met.withColumn("shared_depth", F.max("depth").over(pair)).withColumn("shared_words", F.max("words_here").over(pair))
    twice = lambda also: F.count_if(F.col("left").isNotNull() & also)
    nodes = met.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        (F.sum("n_children") - twice(F.col("depth") < F.col("shared_depth"))).alias("n_children"),
        (F.sum("n_leaves") - twice(F.col("left.last_depth") == F.col("shared_depth"))).alias("n_leaves"),
        (F.sum("saved_tokens") + F.sum(F.when(F.col("left").isNotNull(), F.col("shared_words") - F.col("words_before")).otherwise(0))).alias("saved_tokens"),
    )
    # Shards are in order of conv_id where conversations are equal, so their lists of ids only have to be read on.
    lists = edges.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    hashes = lists.mapInArrow(_hash_lists, "key binary, ends_sha256 string")
    return nodes.join(hashes, "key", "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, hashlib.sha256()
    row = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for next_key, ends in zip(batch.column("key").to_pylist(), batch.column("ends"), strict=True):
            if next_key != key:
                if key is not None:
                    yield row()
                key, digest = next_key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
    if key is not None:
        yield row()
