"""Word-piece token counts from a linear longest-match automaton.

A vocabulary of byte pieces is held as a trie.  Every node also has a failure
link, the node that holds what is left once its longest leading pieces are
taken off, and the number of pieces taken off on the way.  A word is read once
from left to right: when no edge fits the next byte, the link is followed and
its count added.  No piece is ever built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from airq.llm.tables import id_and_text

WORD_END = "</w>"
#: Added to the code of a word's last byte, so that pieces that end a word differ from inner ones.
LAST = 256
#: Distinct words whose counts a task remembers.
REMEMBERED = 400_000
OUT = ["doc_id", "n_words", "n_tokens"]


def read_word_pieces(path: str) -> list[tuple[bytes, bool]]:
    """Pieces of a byte-level vocabulary file: (bytes, whether the piece ends a word).

    Such files write each byte as one printable character: bytes that print
    stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model["added_tokens"]}
    pieces = []
    for piece in model["model"]["vocab"]:
        if piece not in special:
            core = piece.removesuffix(WORD_END)
            pieces.append((bytes(byte_of[c] for c in core), core != piece))
    return pieces


class Automaton:
    """Greedy longest-match piece counts; a word that pieces cannot spell counts as one unknown token."""

    def __init__(self, pieces: Iterable[tuple[bytes, bool]]) -> None:
        edges: list[dict[int, int]] = [{}]
        whole = [False]
        for piece, ends_word in pieces:
            if not piece:
                continue
            node = 0
            for code in [*piece[:-1], piece[-1] + LAST * ends_word]:
                following = edges[node].get(code)
                if following is None:
                    following = edges[node][code] = len(edges)
                    edges.append({})
                    whole.append(False)
                node = following
            whole[node] = True
        link: list[int] = [-1] * len(edges)
        popped = [0] * len(edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for code, node in edges[parent].items():
                queue.append(node)
                if whole[node]:
                    link[node], popped[node] = 0, 1
                    continue
                at, taken = link[parent], popped[parent]
                while at >= 0 and code not in edges[at]:
                    taken += popped[at]
                    at = link[at]
                if at >= 0:
                    link[node], popped[node] = edges[at][code], taken
        self.edges, self.link, self.popped = edges, link, popped

    def count(self, word: bytes) -> int:
        if not word:
            return 0
        edges, link, popped = self.edges, self.link, self.popped
        node = total = 0
        for code in [*word[:-1], word[-1] + LAST]:
            while code not in edges[node]:
                if link[node] < 0:
                    return 1
                total += popped[node]
                node = link[node]
            node = edges[node][code]
        while node:
            if link[node] < 0:
                return 1
            total += popped[node]
            node = link[node]
        return total


class _Counts(dict):
    """Counts by word, filled when first asked for and bounded in size."""

    def __init__(self, automaton: Automaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.automaton.count(word)
        return n


def token_counts(docs: DataFrame, pieces: list[tuple[bytes, bool]]) -> DataFrame:
    """`doc_id`, `n_words` and `n_tokens` of every text, A-Z lower-cased.

    Null and empty texts have no tokens; rows with equal ids stay separate rows.
    The vocabulary is sent to every task: it is a file of fixed size, not data.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(Automaton(sent.value))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").encode().lower().split()
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], OUT)

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    return id_and_text(docs).mapInArrow(count, schema)
