"""Finding benchmark items in training texts with a BM25 index of the items.

Every passage of every document is a query against the items.  An item's BM25
weights are divided by their sum, so a passage that holds all of its words
scores 1, and one threshold fits all items.  As in block-max WAND, most work is
skipped by upper bounds: an item's shortest words together stay below the
threshold, so a passage without any of the other, essential words can't reach
it; and a block of items is only opened if the best weights in it could.
Retrieved items count once the passage really holds their question and answer.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import SEPARATOR, mixed, prefix_hashes, ranges, slices, span_hashes, word_spans
from airq.llm.tables import stored

#: Share of an item's weights that a passage must reach.
THRESHOLD = 0.5
K1, B = 1.2, 0.75
#: Passages overlap by half.  For items of up to half as many words they have this length; it doubles until an item fits.
PASSAGE_WORDS = 200
BLOCK_ITEMS = 16
#: Items in one index, which goes to every task; more items are handled in several passes, with the same result.
INDEX_ITEMS = 50_000
#: The last words of an item count as its answer.
ANSWER_SHARE = 0.25
#: Shares of the word triples of question and answer that the passage must hold; a part of fewer words is one run.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.6, 0.5


@cache
def _character_kinds() -> np.ndarray:
    """For every code point a byte of its kind: a separator of words, punctuation, or part of a word."""
    kinds = np.full(sys.maxunicode + 1, ord("a"), np.uint8)
    kinds[[c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "P"]] = ord(".")
    kinds[np.flatnonzero(SEPARATOR)] = ord(" ")
    return kinds


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the offsets of each row's, and the words' lengths.

    Case is folded, and punctuation at the edges of a word is no part of it
    unless the word has nothing else.
    """
    rows = [str(text, "utf-8", "replace").casefold() for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
    points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
    kinds = _character_kinds()[points]
    starts, ends, words = word_spans(kinds, np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)]))
    inner = np.flatnonzero(kinds == ord("a"))
    first, last = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
    some = first < last
    starts[some], ends[some] = inner[first[some]], inner[last[some] - 1] + 1
    return mixed(span_hashes(prefix_hashes(mixed(points + np.uint64(1))), starts, ends)), words, ends - starts


def _runs(codes: np.ndarray, width: int) -> np.ndarray:
    """Distinct runs of `width` words; none if there are fewer words."""
    n = max(0, len(codes) - width + 1)
    return np.unique(sum((codes[i : i + n] * np.uint64(3 ** (width - 1 - i)) for i in range(width)), np.zeros(n, np.uint64)))


def _parts(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Width and runs of an item's question and answer; up to three words are both, as apart they would be in any text."""
    cut = len(words) - max(1, int(len(words) * ANSWER_SHARE))
    parts = (words[:cut], words[cut:]) if len(words) > 3 else (words, words)
    return [(width, _runs(part, width)) for part in parts for width in [min(3, len(part))]]


@dataclass(frozen=True)
class ItemStatistics:
    """What BM25 needs to know of all items: their number, mean length, and how many hold each word."""

    n_items: int
    mean_words: float
    spread: dict[int, int]


class BlockMaxIndex:
    """Normalised BM25 weights of the words of some items, with the largest of each block of items.

    All of its items are looked for in passages of twice `stride` words.
    """

    def __init__(self, ids: list, items: list[np.ndarray], lengths: dict[int, int], known: ItemStatistics, stride: int) -> None:
        counts = [Counter(words.tolist()) for words in items]
        n_items, mean, spread, length = known.n_items, known.mean_words, known.spread, lengths
        self.ids, self.terms, self.stride = ids, np.array(sorted({word for count in counts for word in count}), np.uint64), stride
        term_of = {word: i for i, word in enumerate(self.terms.tolist())}
        postings, essential = [], []
        for item, count in enumerate(counts):
            damp = K1 * (1 - B + B * len(items[item]) / mean)
            weight = {w: math.log(1 + (n_items - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + damp) for w, n in count.items()}
            total, common = sum(weight.values()), 0.0
            # Short words are the commonest in any text, so they go first and leave the long ones as essential.
            for word in sorted(weight, key=lambda w: (length[w], -spread[w], w)):
                share = weight[word] / total
                postings.append((term_of[word], item, share))
                common += share
                if common >= THRESHOLD - 1e-9:
                    essential.append((term_of[word], item // BLOCK_ITEMS))
        postings.sort()
        self.blocks = len(items) // BLOCK_ITEMS + 1
        term, self.item, self.weight = (np.array(c) for c in zip(*postings, strict=True)) if postings else (np.empty(0, np.int64),) * 3
        keys = term * self.blocks + self.item // BLOCK_ITEMS
        self.block_keys, self.first = np.unique(keys, return_index=True)
        self.n = np.diff(np.append(self.first, len(keys)))
        self.largest = np.maximum.reduceat(self.weight, self.first) if len(keys) else self.weight
        pairs = np.array(sorted(set(essential)), np.int64).reshape(-1, 2)
        self.opens = pairs[:, 1]
        self.open_from = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))
        self.parts = [_parts(words) for words in items]

    def search(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, float, float, float]]:
        """(row, first word, item, score, question overlap, answer overlap) of every item found in a passage."""
        if not len(self.terms) or not len(codes):
            return
        term = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        term[self.terms[term] != codes] = -1
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        chunks = np.diff(offsets) // self.stride + 1
        base = np.cumsum(chunks) - chunks  # a passage is two neighbouring chunks, named by the first
        chunk = base[row] + (np.arange(len(codes)) - offsets[row]) // self.stride
        essential = np.flatnonzero((term >= 0) & (np.diff(self.open_from)[term] > 0))
        n = np.diff(self.open_from)[term[essential]]
        block, at = self.opens[ranges(self.open_from[term[essential]], n)], np.repeat(essential, n)
        passage = np.concatenate([chunk[at], (chunk[at] - 1)[chunk[at] > base[row[at]]]])
        pairs = np.unique(passage * self.blocks + np.concatenate([block, block[chunk[at] > base[row[at]]]]))
        passage, block = pairs // self.blocks, pairs % self.blocks
        owner = np.searchsorted(base, passage, "right") - 1
        start = offsets[owner] + (passage - base[owner]) * self.stride
        end = np.minimum(start + 2 * self.stride, offsets[owner + 1])
        for first in range(0, len(pairs), 2_000):
            some = slice(first, first + 2_000)
            yield from self._score(codes, term, offsets, owner[some], start[some], end[some], block[some])

    def _score(self, codes, term, offsets, owner, start, end, block) -> Iterator[tuple[int, int, int, float, float, float]]:
        pair = np.repeat(np.arange(len(start)), end - start)
        words = term[ranges(start, end - start)]
        keys = np.sort(pair[words >= 0] * len(self.terms) + words[words >= 0])
        keys = keys[np.diff(keys, prepend=-1) > 0]  # each word of a passage counts once
        pair, words = keys // len(self.terms), keys % len(self.terms)
        wanted = words * self.blocks + block[pair]
        at = np.minimum(np.searchsorted(self.block_keys, wanted), len(self.block_keys) - 1)
        hit = self.block_keys[at] == wanted
        pair, at = pair[hit], at[hit]
        bound = np.bincount(pair, self.largest[at], len(start))
        live = bound[pair] >= THRESHOLD
        pair, at = pair[live], at[live]
        posting = ranges(self.first[at], self.n[at])
        scored, which = np.unique(np.repeat(pair, self.n[at]) * len(self.ids) + self.item[posting], return_inverse=True)
        score = np.bincount(which, self.weight[posting], len(scored))
        for i in np.flatnonzero(score >= THRESHOLD):
            p, item = divmod(int(scored[i]), len(self.ids))
            passage = codes[start[p] : end[p]]
            question, answer = (float(np.isin(runs, _runs(passage, width)).mean()) for width, runs in self.parts[item])
            if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP:
                yield int(owner[p]), int(start[p] - offsets[owner[p]]), item, float(score[i]), question, answer


def build_indexes(ids: list, texts: pa.Array, known: ItemStatistics) -> list[BlockMaxIndex]:
    """One index for each passage length that the items need, so that none depends on how long others are."""
    codes, offsets, sizes = _tokens(texts)
    lengths = dict(zip(codes.tolist(), sizes.tolist(), strict=True))
    groups = defaultdict(list)
    for i, n in enumerate(np.diff(offsets).tolist()):
        stride = PASSAGE_WORDS // 2
        while stride < n:
            stride *= 2
        groups[stride].append(i)
    return [BlockMaxIndex([ids[i] for i in some], [codes[offsets[i] : offsets[i + 1]] for i in some], lengths, known, stride) for stride, some in sorted(groups.items())]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(turn, word, times) for every different word of every item; each item also gives a row without a word that counts all of its words."""
    for batch in slices(batches):
        codes, offsets, _ = _tokens(batch.column("text"))
        for turn, first, last in zip(batch.column("turn").to_pylist(), offsets, offsets[1:], strict=False):
            words = np.unique(codes[first:last]).view(np.int64)
            times = pa.array([last - first, *[1] * len(words)], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([turn] * len(times), pa.int64()), pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(words)]), times], ["turn", "word", "times"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`doc_id`, `item_id`, `score`, overlaps and `first_word` of the best passage, for every item that a document holds.

    Null and empty texts and items are never found.  Repeated items are found
    one by one; rows with equal document ids give one row for each item.  Other
    items matter to an item only through the word frequencies taken over all.
    """
    items = items.select("item_id", "text").where("trim(text) != ''")
    passes = max(1, -(-items.count() // INDEX_ITEMS))
    items = items.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    words = stored(items.select("turn", "text").mapInArrow(_item_words, "turn bigint, word bigint, times bigint"))
    n_items, n_words = words.where("word IS NULL").agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    spread = words.where("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("spread"))
    id_types = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = "doc_id {}, item_id {}, score double, question_overlap double, answer_overlap double, first_word bigint".format(*id_types)
    found = docs.sparkSession.createDataFrame([], schema)
    for turn in range(passes):
        part = items.where(F.col("turn") == turn).orderBy("item_id").toArrow()
        own = spread.join(words.where(F.col("turn") == turn).select("word").distinct(), "word", "left_semi").toArrow()
        known = ItemStatistics(n_items, n_words / max(1, n_items), dict(zip(own["word"].to_numpy().view(np.uint64).tolist(), own["spread"].to_pylist(), strict=True)))
        sent = docs.sparkSession.sparkContext.broadcast((part["item_id"].to_pylist(), part["text"].combine_chunks(), known))

        def search(batches: Iterator[pa.RecordBatch], sent=sent, id_type=part.schema.field("item_id").type) -> Iterator[pa.RecordBatch]:
            indexes = build_indexes(*sent.value)
            for batch in slices(batches):
                codes, offsets, _ = _tokens(batch.column("text"))
                hits = [(row, word, index.ids[item], *rest) for index in indexes for row, word, item, *rest in index.search(codes, offsets)]
                row, word, item, score, question, answer = zip(*hits, strict=True) if hits else ((),) * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, id_type), *(pa.array(x, pa.float64()) for x in (score, question, answer)), pa.array(word, pa.int64())],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    best = F.max_by(F.struct("score", "question_overlap", "answer_overlap", "first_word"), F.struct("score", "question_overlap", "answer_overlap", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
