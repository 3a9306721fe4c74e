"""Periodic runs against a search of every period at every word.  All texts are made up here."""

from __future__ import annotations

import random
from functools import partial

import pytest

from airq.llm.periodic_runs import collapse_runs


def runs_of(words: list[str]) -> dict[tuple[int, int], int]:
    """{(start, length): smallest period}."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return found


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "one", "x " * 5, "x " * 6, "a b " * 4, "a b " * 3 + "a", "x " * 900, "a a b " * 70 + "a a a a a a a"]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = [rng.choice("abcdé") for _ in range(rng.choice([1, 2, 3, 5, 8, 17, 33]))]
            words += (part * 9)[: rng.randint(1, 6) * len(part) + rng.randint(0, len(part))] + [rng.choice("abxyz") for _ in range(rng.randint(0, 3))]
        texts.append(" ".join(words))
    order = ["a", "b"]  # a sequence on which sums of powers modulo 2**64 collide
    for _ in range(11):
        order += [{"a": "b", "b": "a"}[x] for x in order]
    return [*texts, " ".join(order), texts[20], texts[20]]


@pytest.mark.parametrize("limits", [{}, {"long_text": 40, "piece_words": 64}])
def test_runs(spark, limits):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], "doc_id bigint, text string, runs string, period int")
    rows = partial(collapse_runs, **limits)(docs.repartition(3)).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words)
        gone = {at for (start, length), period in runs.items() for at in range(start + period, start + length)}
        assert found[i].n_words == len(words)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == [(s, n, p) for (s, n), p in sorted(runs.items(), key=lambda run: (run[0][0], run[1]))]
        assert found[i].collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x y " * 9), (1, "x y " * 9), (1, "z"), (None, "x y " * 9), (None, None)], "doc_id bigint, text string")
    found = sorted((str(row.doc_id), row.collapsed, len(row.runs)) for row in collapse_runs(docs).collect())
    assert found == [("1", "x y", 1), ("1", "x y", 1), ("1", "z", 0), ("None", "", 0), ("None", "x y", 1)]
    assert collapse_runs(docs.limit(0)).count() == 0
