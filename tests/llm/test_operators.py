"""Every text operator against a plain recomputation, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airq.llm import (
    byte_dedup, decontamination, fingerprints, jaccard_join, language_model, mixing, neighbours, passage_dedup, privacy, quality,
    subword_lattice, token_counts,
)
from airq.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, twin string, row_key string, start string"


def made_up_texts() -> list[str | None]:
    """Invented words with copies, edited copies, shared passages, repeats inside a text, and empty or odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mé", "Ti", "su", "ß"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    passage = say(60)
    long = say(150)
    edited = list(long)
    edited[70] = "changed"
    texts = [" ".join(say(rng.randint(1, 90))) for _ in range(12)]
    texts += [" ".join(long), " ".join(long), " ".join(edited), " ".join(say(20) + passage + say(9)), " ".join(passage + say(30)), " ".join(passage + say(3) + passage)]
    return [*texts, None, "", "  \n\t", "one", "one", "One two", "a" * 5000, "x " * 700, "日本 🙂   y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 4 else f"s{i % 5}", "clash", "clash", "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def removed_runs(flags: list[bool]) -> int:
    return sum(flag and not (i and flags[i - 1]) for i, flag in enumerate(flags))


def test_repeated_passages(docs, texts):
    found, seen = by_id(passage_dedup.remove_repeated_passages(docs)), set()
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id])
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(word for word, flag in zip(words, gone, strict=True) if not flag)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"], found[doc_id]["kept"]) == (len(words), sum(gone), kept)


@pytest.mark.parametrize("most_kinds", [byte_dedup.MOST_KINDS, 1])
def test_repeated_bytes(docs, texts, most_kinds, monkeypatch):
    monkeypatch.setattr(byte_dedup, "MOST_KINDS", most_kinds)
    found = by_id(byte_dedup.remove_repeated_bytes(docs))
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    times = Counter(text[i : i + 200] for text in data.values() for i in range(len(text) - 199))
    for doc_id, text in data.items():
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), sum(gone), removed_runs(gone))
        assert bytes(row["kept"]) == bytes(b for b, flag in zip(text, gone, strict=True) if not flag)


def test_one_very_long_text(spark):
    rng = np.random.default_rng(6)
    line = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes().decode()
    passage, rest = line(700), line(20_000_000)
    long = rest[:9_000_000] + passage + rest[9_000_000:] + rest[524_000:525_000]  # a repeat across the edge of two pieces
    found = by_id(byte_dedup.remove_repeated_bytes(spark.createDataFrame([(1, long), (2, f"{passage}!")], "doc_id bigint, text string")))
    assert (found[1]["n_bytes"], found[1]["n_removed"], found[1]["n_spans"]) == (20_001_700, 2_700, 3)
    assert bytes(found[1]["kept"]).decode() == rest[:524_000] + rest[525_000:] and bytes(found[2]["kept"]) == b"!"


def test_near_duplicates(docs, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.translate(lower))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(jaccard_join.near_duplicates(docs))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_sketches_of_similar_sets_share_a_block():
    rng = np.random.default_rng(3)
    for size in (*range(3, 24), 50, 150, 400, 2000):
        for larger in {size, size + size // 6, size + size // 3}:
            alone = (size + larger) // 7  # shingles that only one of them has when the similarity is just reached
            shared = (size + larger - alone + 1) // 2
            pairs = 400 if size < 24 else 20
            sets = []
            for _ in range(pairs):
                codes = rng.integers(1, 1 << 48, size + larger - shared, dtype=np.uint64)
                sets += [codes[:size], codes[size - shared :]]
            row, block = jaccard_join.sketch_blocks(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            blocks = [set() for _ in sets]
            for r, b in zip(row.tolist(), block.tolist(), strict=True):
                blocks[r].add(b)
            assert all(blocks[i] & blocks[i + 1] for i in range(0, len(sets), 2))


def test_rows_without_id_carry_links(spark):
    words = [f"w{i}" for i in range(104)]
    chain = [(5, words[:80]), (None, words[8:88]), (7, words[16:96]), (9, words[40:104])]  # only neighbours are alike
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in chain], "doc_id bigint, text string")
    copied = docs.unionByName(spark.createDataFrame([(None, " ".join(chain[0][1]))], docs.schema))
    assert {row.doc_id: row.component_id for row in jaccard_join.near_duplicates(copied).collect()} == {5: 5, None: 5, 7: 5, 9: 9}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (98, 100), (7, 7)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98, 100: 98}


# The addresses and numbers in this test are invented.
def test_personal_data(spark):
    text = "é mail ann.b+c@mail.example.org, x@y @z.com a@b.c.d_e@f.gh ip 10.0.0.256 10.1.2.3 card 4111 1111 1111 1111 4111 1111 1111 1112 call +49 (30) 123-4567."
    found = privacy.entity_spans(text)
    assert [(privacy.KINDS[k], text[a:b]) for a, k, b in found] == [
        ("email", "ann.b+c@mail.example.org"), ("email", "a@b.c.d"), ("email", "_e@f.gh"), ("ip", "10.1.2.3"), ("phone", "+49 (30) 123-4567"),
    ]
    filler = [f"word{i} other{i % 7} thing" for i in range(60)]
    hidden = [f"{filler[i]} the Zorblax office answers at zor@example.org today {filler[i + 1]}" for i in range(5)]
    docs = spark.createDataFrame([*enumerate([*hidden, *filler, None, ""])], "doc_id bigint, text string")
    redacted = by_id(privacy.redact(docs, privacy.find_personal_data(docs)))
    assert all("[EMAIL]" in redacted[i]["text"] and "Zorblax" not in redacted[i]["text"] and "thing" in redacted[i]["text"] for i in range(5))
    assert all(redacted[5 + i]["text"] == text for i, text in enumerate(filler))
    assert redacted[65]["text"] is None and redacted[66]["text"] == ""


# Made-up digits and addresses, as a log might hold them.
def test_personal_data_in_masses(spark):
    zeros = "0" * 10_000
    log = " ".join(f"user{i}@mail.example.org from 10.{i % 250}.0.{i % 99}" for i in range(25_000))
    docs = spark.createDataFrame([(1, f"{zeros}1.1.1.1 {zeros}.0.0.300"), (2, log)], "doc_id bigint, text string")
    found = by_id(privacy.find_personal_data(docs))
    assert [(e["start"], e["end"]) for e in found[1]["entities"]] == [(0, 10_007)] and len(found[2]["entities"]) == 50_000


# The names, addresses and texts in this test are invented.
def test_disclosing_terms(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(f"word{rng.randint(1, 60)}" for _ in range(n))
    near = [f"{say(9)} ask Zorblax at zor@example.org {say(30)} zorblax, {say(5)}" for _ in range(2)]
    once = f"{say(9)} ask Quimby at qui@example.org {say(9)}"
    copied = [f"{say(9)} ask Vandrel at van@example.org {say(9)}" for _ in range(3)]
    edited = f"{say(9)} ask Wexford at wex@example.org {say(9)}"
    texts = [*near, once, once, *copied * 40, edited, f"{edited[:-1]}x", f"{say(20)} zor@example.org {say(20)} Zorblax", *(say(40) for _ in range(300))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    redacted = [row["text"] for _, row in sorted(by_id(privacy.redact(docs, privacy.find_personal_data(docs))).items())]
    assert not any("zorblax" in text.lower() for text in redacted)
    assert sum("Quimby" in text for text in redacted) == 2 and sum("Wexford" in text for text in redacted) == 2
    assert not any("Vandrel" in text for text in redacted)
    assert redacted[-300:] == texts[-300:]


def test_mix(docs, texts):
    found = by_id(mixing.mix_sources(docs))
    source = {row.doc_id: row.source for row in docs.collect()}
    assert {i: row["size"] for i, row in found.items()} == {i: len(WORD.findall(text)) for i, text in texts.items()}
    targets = {source[i]: row["target"] for i, row in found.items()}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in found.values()))
    assert all(row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3 for row in found.values())
    assert all(target <= 3 * next(row["source_size"] for i, row in found.items() if source[i] == name) + 1e-6 for name, target in targets.items())
    assert by_id(mixing.mix_sources(docs.repartition(5))) == found


def test_mix_meets_targets_with_tilted_rates(spark):
    rng = random.Random(8)
    sizes = {name: [rng.choice([5, 40, 200, 900]) + rng.randint(0, 30) for _ in range(300)] + [30_000] * (name == "b") for name in "abcd"}
    sizes["tiny"] = [7, 9]
    docs = spark.createDataFrame([(i, "w " * n, name) for i, (name, n) in enumerate((name, n) for name, some in sizes.items() for n in some)], "doc_id bigint, text string, source string")
    rows = docs.select("source", (F.length("text") / 2).cast("long").alias("size"))
    sources = mixing.source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    for row in mixing.source_tilts(rows, sources).collect():
        total = lambda tilt, some=sizes[row.source]: sum(n * min(3.0, math.exp(min(9, tilt * n))) for n in some)
        if row.tilt is None:
            assert row.target == pytest.approx(3 * sum(sizes[row.source]))
            continue
        low, high = -5.0, 5.0 / min(sizes[row.source])
        for _ in range(200):
            low, high = ((low + high) / 2, high) if total((low + high) / 2) < row.target else (low, (low + high) / 2)
        assert total(row.tilt) == pytest.approx(row.target, rel=1e-5, abs=1) and row.tilt == pytest.approx(low, rel=1e-2, abs=1e-7)
    taken, target = Counter(), {}
    names = [name for name, some in sizes.items() for _ in some]
    for row, source in zip(sorted(mixing.mix_sources(docs).collect()), names, strict=True):
        taken[source] += row["taken"]
        target[source] = row["target"]
    assert all(taken[name] == pytest.approx(target[name], abs=10) for name in sizes)


def test_limited_targets_pass_their_excess_on(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1), ("c", 89)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sources).collect()}
    assert found == {"a": pytest.approx(97 / 4), "b": pytest.approx(3), "c": pytest.approx(97 * 3 / 4)}


def test_leaks(spark, docs):
    items = [(1, "Which of the seven lamps burns in the northern tower? The green lamp of the old keeper burns there."), (2, None), (3, "")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    filler = " ".join(f"w{i}" for i in range(250))
    rows = [(1, f"{filler} {items[0][1]} {filler}"), (2, filler), (3, items[0][1][:50]), (4, None), (5, items[0][1].upper())]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1, 1), (5, 1)}


def test_leaks_in_other_case_and_punctuation(spark):
    item = "À quelle heure l'été ramène-t-il Éloïse près du chêne señorial? À midi, répète le garçon à Zoë."
    filler = " ".join(f"w{i}" for i in range(250))
    quoted = " ".join(f"«{word.strip('?,.')}»" for word in item.split())
    rows = [(1, f"{filler} {item.upper()} {filler}"), (2, f"{filler} {quoted} {filler}"), (3, filler)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert {row.doc_id: (row.question_overlap, row.answer_overlap) for row in found.collect()} == {1: (1, 1), 2: (1, 1)}


def test_leaks_of_short_items(spark):
    items = [(1, "What colour is grass? Green"), (2, "Largest planet? Jupiter"), (3, "Who wrote the long poem about seven lamps? Ada Quill"), (4, "Grass")]
    filler = " ".join(f"w{i}" for i in range(250))
    rows = [(item_id, f"{filler} {text} {filler}") for item_id, text in items[:3]]
    rows += [(5, f"{filler} the largest green planet is Jupiter {filler}"), (6, "grass"), (7, f"{filler} what colour is grass? Blue")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(1, 1), (1, 4), (2, 2), (3, 3), (6, 4), (7, 4)}


def test_leaks_do_not_depend_on_other_items_or_passes(spark, monkeypatch):
    rng = random.Random(9)
    say = lambda n: " ".join(f"w{rng.randint(1, 3000)}" for _ in range(n))
    items = [(i, say(rng.choice([6, 15, 40, 130]))) for i in range(40)]
    whole = [(i, f"{say(230)} {text} {say(90)}") for i, text in items]
    split = [(100 + i, f"{say(150)} {text[: len(text) // 2]} {say(60)} {text[len(text) // 2 :]} {say(90)}") for i, text in items]
    docs = spark.createDataFrame([*whole, *split], "doc_id bigint, text string")
    leaks = lambda some: {tuple(row) for row in decontamination.find_leaks(docs, spark.createDataFrame(some, "item_id int, text string")).collect()}
    found = leaks(items)
    assert {(i, i) for i, _ in items} <= {row[:2] for row in found}
    unrelated = (99, " ".join(f"other{i}" for i in range(900)))
    assert {row[:2] for row in leaks([*items, unrelated])} == {row[:2] for row in found}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 15)
    same = leaks(items)
    assert {row[:2] for row in same} == {row[:2] for row in found}
    assert sorted(row[2] for row in same) == pytest.approx(sorted(row[2] for row in found))


def test_quality_of_held_out_rows(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["sun", "moon", "river", "stone", "walks", "over"]) + str(rng.randint(1, 9)) * (rng.random() < 0.1) for _ in range(60))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! ")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    statistics = quality.document_statistics(docs)
    found = by_id(quality.quality_scores(statistics, quality.fit_quality(statistics, labels)))
    assert np.mean([(found[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.98
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert {row["score"] for row in by_id(quality.quality_scores(statistics, quality.fit_quality(statistics, labels.limit(0)))).values()} == {0.5}


def test_isotonic_means():
    assert quality.isotonic(np.array([1.0, 0, 3, 1]), np.array([2.0, 2, 4, 2])).tolist() == [0.25, 0.25, pytest.approx(4 / 6), pytest.approx(4 / 6)]


def test_piece_counts(spark, docs, texts):
    pieces = [(bytes([b]), end) for b in range(256) for end in (False, True) if b != ord("q")] + [(p.encode(), e) for p, e in [("ka", False), ("kalo", True), ("lo", True), ("loka", False), ("kalok", False), ("su", True)]]
    vocabulary = set(pieces)

    def greedy(word: bytes) -> int:
        at = n = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if (word[at:e], e == len(word)) in vocabulary), None)
            if end is None:
                return 1
            at, n = end, n + 1
        return n

    found = by_id(token_counts.token_counts(docs, pieces))
    assert {i: row["n_tokens"] for i, row in found.items()} == {i: sum(greedy(w.encode().lower()) for w in WORD.findall(text)) for i, text in texts.items()}
    assert token_counts.Automaton(pieces).count(b"kaqka") == 1


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁", "▁ab", "a", "b", "ab", "abc", "c", "▁a"]
    logs = np.log(np.array([0.2, 0.1, 0.2, 0.1, 0.1, 0.1, 0.1, 0.1]))
    lattice, table = subword_lattice.Lattice(pieces, logs), dict(zip(pieces, np.exp(logs), strict=True))

    def total(word: str) -> float:
        return 1.0 if not word else sum(table[word[:i]] * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in table)

    words = ["abc", "a", "cab", "abcabcab"]
    assert np.exp(lattice.log_probabilities(words)) == pytest.approx([total(f"▁{word}") for word in words])
    assert lattice.expected_pieces(["a"]) == pytest.approx([0.04 / 0.14, 0, 0.04 / 0.14, 0, 0, 0, 0, 0.1 / 0.14])


def test_text_likelihoods(docs, texts):
    train = {i: i % 3 > 0 for i in texts}
    pieces = ["▁", *"kalomésutiß"]
    scored = language_model.score_texts(docs, docs["doc_id"] % 3 > 0, pieces, np.log(np.full(len(pieces), 1 / len(pieces))))
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)] + [""] for i, text in texts.items()}
    counts = Counter(w for i, words in tokens.items() if train[i] for w in words)
    n, kinds = sum(counts.values()), len(counts)
    for i, row in by_id(scored).items():
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in tokens[i]))
        assert -math.inf < row["score"] < 0


def test_next_document_and_digests(docs, texts, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 4)
    import pyarrow as pa

    visit = lambda ids, own, following: {"doc_id": pa.array(ids, pa.int64()), "own": pa.array(own), "following": pa.array(following)}
    found = by_id(neighbours.with_next(docs, visit, "doc_id bigint, own binary, following binary"))
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        assert (bytes(found[i]["own"]).decode(), bytes(found[i]["following"]).decode()) == (texts[i], texts[after])
    information = fingerprints.byte_information(docs)
    long = texts[12].encode()
    same, edited, other, none = fingerprints.bloom_chains([long, long[:600] + b"something else", texts[15].encode(), b""], information)
    assert fingerprints.likeness(same, same) == 1 and fingerprints.likeness(none, none) == 1 and fingerprints.likeness(same, none) == 0
    assert fingerprints.likeness(same, edited) > 0.4 > 0.2 > fingerprints.likeness(same, other)


def test_empty_tables(docs):
    empty = docs.limit(0)
    results = [
        passage_dedup.remove_repeated_passages(empty), byte_dedup.remove_repeated_bytes(empty), jaccard_join.near_duplicates(empty), mixing.mix_sources(empty),
        privacy.find_personal_data(empty), token_counts.token_counts(empty, []), language_model.score_texts(empty, empty["doc_id"] > 0, ["a"], np.zeros(1)),
        quality.document_statistics(empty), decontamination.find_leaks(empty, empty.selectExpr("doc_id AS item_id", "text")),
        decontamination.find_leaks(docs, empty.selectExpr("doc_id AS item_id", "text")), neighbours.with_next(empty, None, "doc_id bigint"),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (1, text + " more", "a"), (None, text, None), (None, None, None)], "doc_id bigint, text string, source string")
    results = [
        passage_dedup.remove_repeated_passages(rows), byte_dedup.remove_repeated_bytes(rows), jaccard_join.near_duplicates(rows), mixing.mix_sources(rows),
        privacy.find_personal_data(rows), token_counts.token_counts(rows, []), quality.document_statistics(rows),
        language_model.score_texts(rows, rows["doc_id"] > 0, ["a"], np.zeros(1)),
    ]
    for frame in results:
        assert sorted(str(row["doc_id"]) for row in frame.collect()) == ["1", "1", "1", "None", "None"]
