"""Probability of a word as the sum over all ways to spell it with vocabulary pieces.

The pieces of an existing unigram vocabulary form a lattice over each word.  A
forward recursion in log space adds up the probabilities of all paths, so no
single segmentation is picked.  Words of one length are handled together.
"""

from __future__ import annotations

import numpy as np

from airq.llm.arrays import BASE, INVERSE, mixed, powers, ranges

WORD_START = "▁"
#: Log probability of each UTF-8 byte of a character that no piece holds.
BYTE_LOG = float(np.log(1e-5 / 256))
#: Flattens the start of the curve that turns the vocabulary's ranks into probabilities.
RANK_OFFSET = 10
TABLE_BITS = np.uint64(20)


def read_unigrams(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a SentencePiece model file and their log probabilities, by the rank that their scores give."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and model.get_score(i) > -1e8]
    rank = np.argsort(np.argsort([-model.get_score(i) for i in kept], kind="stable"), kind="stable")
    share = 1 / (rank + RANK_OFFSET)
    return [model.id_to_piece(i) for i in kept], np.log(share / share.sum())


class Lattice:
    def __init__(self, pieces: list[str], logs: np.ndarray) -> None:
        self.logs = np.append(logs, 0.0)
        lengths = np.array([len(p) for p in pieces], np.int64)
        self.longest = int(lengths.max(initial=1))
        spread = _codes(pieces) * powers(BASE, self.longest)[ranges(np.zeros_like(lengths), lengths)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(spread, dtype=np.uint64)])
        ends = np.cumsum(lengths)
        hashes = sums[ends] - sums[ends - lengths]
        self.hashes = np.append(hashes, np.uint64(0))
        # One slot for each hash; the few pieces that share a slot are looked up one by one.
        self.table = np.full(1 << int(TABLE_BITS), len(pieces), np.int32)
        self.table[self._slot(hashes)] = np.arange(len(pieces))
        late = np.flatnonzero(self.table[self._slot(hashes)] != np.arange(len(pieces)))
        self.late = late[np.argsort(hashes[late])]
        self.late_hashes = hashes[self.late]
        self.used = self.table < len(pieces)

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64) - TABLE_BITS).view(np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the spans are pieces, and which ones."""
        slot = self._slot(hashes)
        near = np.flatnonzero(self.used[slot])  # most spans are no piece and end here
        hashes, piece = hashes[near], self.table[slot[near]]
        other = np.flatnonzero(self.hashes[piece] != hashes)
        if len(self.late) and len(other):
            at = np.minimum(np.searchsorted(self.late_hashes, hashes[other]), len(self.late) - 1)
            piece[other] = np.where(self.late_hashes[at] == hashes[other], self.late[at], -1)
        else:
            piece[other] = -1
        hit = np.flatnonzero(piece >= 0)
        return near[hit], piece[hit]

    def _by_length(self, words: list[str]):
        """Blocks of words with one length: their places and their characters, one row per position."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for part in np.array_split(same, len(same) * lengths[same[0]] // 200_000 + 1):
                chars = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32)
                yield part, np.concatenate([np.full((1, len(part)), ord(WORD_START), np.uint32), chars.reshape(len(part), -1).T])

    def _arcs(self, chars: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces, log probabilities) for every span, in order of ends; a character always has an arc."""
        codes = mixed(chars.astype(np.uint64) + np.uint64(1))
        prefix = np.concatenate([np.zeros((1, chars.shape[1]), np.uint64), np.cumsum(codes * powers(BASE, len(chars))[:, None], axis=0, dtype=np.uint64)])
        back = powers(INVERSE, len(chars) + 1)
        size = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        arcs = []
        for end in range(1, len(chars) + 1):
            for start in range(max(0, end - self.longest), end):
                word, piece = self._find((prefix[end] - prefix[start]) * back[start])
                if end - start == 1:
                    every = np.full(chars.shape[1], len(self.hashes) - 1)
                    every[word] = piece
                    log = np.where(every == len(self.hashes) - 1, BYTE_LOG * size[start], self.logs[every])
                    arcs.append((start, end, np.arange(len(every)), every, log))
                elif len(word):
                    arcs.append((start, end, word, piece, self.logs[piece]))
        return arcs

    def _forward(self, arcs: list, length: int, n: int) -> np.ndarray:
        total = np.full((length + 1, n), -np.inf)
        total[0] = 0
        for start, end, word, _, log in arcs:
            total[end, word] = np.logaddexp(total[end, word], total[start, word] + log)
        return total

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, summed over all segmentations."""
        out = np.zeros(len(words))
        for part, chars in self._by_length(words):
            out[part] = self._forward(self._arcs(chars), len(chars), len(part))[-1]
        return out

    def expected_pieces(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected over all segmentations of the words, each weighted by its probability."""
        totals = np.zeros(len(self.hashes))
        for part, chars in self._by_length(words):
            arcs = self._arcs(chars)
            before = self._forward(arcs, len(chars), len(part))
            after = np.full((len(chars) + 1, len(part)), -np.inf)
            after[-1] = 0
            for start, end, word, _, log in sorted(arcs, key=lambda arc: -arc[0]):
                after[start, word] = np.logaddexp(after[start, word], after[end, word] + log)
            shares = [np.exp(before[start, word] + log + after[end, word] - before[-1, word]) for start, end, word, _, log in arcs]
            totals += np.bincount(np.concatenate([arc[3] for arc in arcs]), np.concatenate(shares), len(totals))
        return totals[:-1]


def _codes(words: list[str]) -> np.ndarray:
    return mixed(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
