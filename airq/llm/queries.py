"""Jobs of (spark, tables_dir) that apply the operators to the text tables."""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import (
    byte_dedup, decontamination, fingerprints, jaccard_join, language_model, mixing, neighbours, passage_dedup, periodic_runs, privacy, quality, subword_lattice,
    token_counts, warc,
)
from airq.llm.tables import checkpoint_folder, read_documents, stored

QUALITY_CUT = 0.3


def hash_fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities and disclosing terms of every document: counts, a digest of the entities and a list of all spans."""
    found = privacy.find_personal_data(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = lambda s, kind: F.struct(s["start"], F.array_position(F.array(*map(F.lit, privacy.KINDS)), kind), kind.alias("kind"), s["end"])
    terms = F.coalesce(F.transform("terms", lambda t: order(t, F.lit("term"))), F.array())
    spans = F.when(F.col("terms").isNull(), F.transform("entities", lambda e: order(e, e["kind"]))).otherwise(
        F.array_sort(F.concat(F.transform("entities", lambda e: order(e, e["kind"])), terms)))
    return found.select("doc_id", *map(count, privacy.KINDS[:4]), F.sha2(_listed(F.col("entities")), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_documents(spark, tables_dir)).drop("row_key", "copies")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside a held-out fifth."""
    statistics = stored(quality.document_statistics(read_documents(spark, tables_dir)))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(hash_fold(5) != 0)
    scores = quality.quality_scores(statistics, quality.fit_quality(statistics, labels))
    held_out = F.coalesce(hash_fold(5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def piece_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by a vocabulary file (default: the one in the folder TOKENIZER_DIR names)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(read_documents(spark, tables_dir), token_counts.read_word_pieces(path))


def passage_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 20 words seen earlier are gone."""
    kept = passage_dedup.remove_repeated_passages(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def byte_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur more than once are gone."""
    kept = byte_dedup.remove_repeated_bytes(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document and the group of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(read_documents(spark, tables_dir)).drop("row_key", "group_key")


def text_likelihoods(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    pieces, logs = subword_lattice.read_unigrams(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = language_model.score_texts(read_documents(spark, tables_dir), hash_fold(7) != 2, pieces, logs)
    held_out = F.coalesce(hash_fold(7) == 2, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document, and how alike it is to an edited copy and to the next document.

    The edited copy ends in the start of the next document instead of its own last third.
    """
    docs = read_documents(spark, tables_dir)
    information = fingerprints.byte_information(docs)

    def compare(ids: list, texts: list[bytes], following: list[bytes]) -> dict[str, pa.Array]:
        own = [t.decode() for t in texts]
        edited = [(a[: len(a) - len(a) // 3] + b[: len(a) // 3 * 4].decode(errors="ignore")[: len(a) // 3]).encode() for a, b in zip(own, following, strict=True)]
        chains = [fingerprints.bloom_chains(t, information) for t in (texts, edited, following)]
        return {
            "doc_id": pa.array(ids, pa.int64()),
            "n_chars": pa.array([len(t) for t in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
            "fingerprint": pa.array([fingerprints.digest(c) for c in chains[0]]),
            "edited_fingerprint": pa.array([fingerprints.digest(c) for c in chains[1]]),
            "near_edited": pa.array([fingerprints.likeness(a, b) for a, b in zip(chains[0], chains[1], strict=True)]),
            "near_next": pa.array([fingerprints.likeness(a, b) for a, b in zip(chains[0], chains[2], strict=True)]),
        }

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return neighbours.with_next(docs, compare, schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the passage that shows it."""
    return decontamination.find_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with most rounds, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rounds"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, looked up by its address and read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = f"{checkpoint_folder(spark)}/archive-{uuid.uuid4().hex}"
    directory = warc.build_index(warc.write_archives(pages, folder), folder)
    captures = warc.find_captures(warc.capture_keys(pages), directory, folder)
    return warc.read_captures(captures, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
