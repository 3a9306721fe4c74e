"""The corpus pipeline on a tables folder made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["sun", "moon", "river", "stone", "walks", "over", "hill", "wind", "slow", "light"]) for _ in range(n))
    item = "Which of the seven lamps burns in the northern tower? The green lamp of the old keeper burns there."
    texts = [say(80) if i % 4 else say(80).upper().replace(" ", "!! ") for i in range(200)]
    texts[1], texts[2], texts[3] = texts[5], f"{say(30)} {item} {say(30)}", f"{say(40)} jo@example.org {say(40)}"  # an invented address
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == before.columns
        kept.append({row.doc_id: row.text for row in docs.collect()})
    assert set(kept[0]) == {i for i in range(200) if i % 4}
    assert set(kept[0]) - set(kept[1]) == {5}
    assert set(kept[1]) - set(kept[2]) == {2}
    assert set(kept[2]) == set(kept[3]) and "[EMAIL]" in kept[3][3]
    assert all(row.copies in (1, 2, 3) for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect())


def test_mix_keeps_other_columns(spark):
    rows = [(i, f"word {i} " * 5, None if i % 2 else "a", "mine", 9) for i in range(12)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, "mine", 9)], "doc_id bigint, text string, source string, row_key string, copies int")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert all(row.row_key == "mine" and row.copies in (1, 2, 3) for row in mixed.collect())
    assert corpus_pipeline.mix_to_targets(spark, docs.limit(0), "").count() == 0


def test_odd_rows_in_filtering_stages(spark, tmp_path):
    words = [f"w{i}" for i in range(200)]
    one, two, item = " ".join(words[:90]), " ".join(words[100:180]), "Which lamp burns in the tower? The green lamp of Quill."
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, one), (1, one), (None, one), (2, f"{one} more"), (None, two), (None, two), (3, None), (3, None), (4, ""), (None, f"{two[:60]} {item}"), (5, f"{item} {one[:60]}")]
    docs = spark.createDataFrame([(i, text, "mine", 7) for i, text in rows], "doc_id bigint, text string, row_key string, group_key int")
    as_rows = lambda frame: sorted(((row.doc_id, row.text) for row in frame.collect()), key=str)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").cache()
    assert kept.columns == docs.columns
    assert as_rows(kept) == sorted([(1, one), (None, two), (3, None), (4, ""), *rows[-2:]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert clean.columns == docs.columns and as_rows(clean) == sorted([(1, one), (None, two), (3, None), (4, "")], key=str)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_leaks):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
