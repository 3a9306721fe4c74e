"""From raw documents to a training mix, in five stages.

Each stage gets the documents its predecessor kept.  `run` stores what a stage
returns below the shared checkpoint folder, and the next one reads it there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import decontamination, jaccard_join, mixing, privacy, quality
from airq.llm.queries import QUALITY_CUT
from airq.llm.tables import checkpoint_folder, read_documents, row_key, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from all labels, rejects.  Repeated rows, and ones without id or text, are judged like others."""
    statistics = stored(quality.document_statistics(docs))
    model = quality.fit_quality(statistics, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.keep_scored(docs, model, QUALITY_CUT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id, one without an id only if none has any.

    Texts without words, null ones included, all stay.  Of rows that repeat both id and text one stays.
    """
    groups = jaccard_join.near_duplicates(docs)
    first = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    times = groups.groupBy("group_key", "row_key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("times"))
    chosen = stored(times.groupBy("group_key").agg(first.alias("_row"), F.min_by("times", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("_times")))
    kept = docs.withColumn("_row", row_key()).join(chosen.select("_row", "_times"), "_row")
    once = kept.where("_times > 1").dropDuplicates(["_row"])
    return kept.where("_times = 1").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold the question and answer of a benchmark item, whether or not they have an id; null and empty texts stay."""
    leaks = decontamination.find_leaks(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(found, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and terms that would disclose it, in every text.  All rows stay, and a null text stays null."""
    redacted = privacy.redact(docs, privacy.find_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document with `copies`, how often it is taken (in place of a column of that name); documents not taken go."""
    mix = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("row_key").alias("_mixed_row")).agg(F.max("copies").alias("copies"))
    return docs.drop("copies").withColumn("_mixed_row", row_key()).join(mix, "_mixed_row").drop("_mixed_row")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_documents(spark, tables_dir)
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
