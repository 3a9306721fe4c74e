"""Reading the text tables and identifying their rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only `doc_id` and `text`, so that further columns can carry any name."""
    return docs.select("doc_id", "text")


def row_key() -> Column:
    """64-bit key of a row: the same for rows that repeat both id and text, defined for nulls."""
    return F.xxhash64("doc_id", "text")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share: what the session names, or for a local one a folder in its warehouse."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(shared or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Materialise a table in the shared checkpoint folder and cut its lineage."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like `stored`, as compressed Parquet: for large tables, or ones that several joins read in part."""
    path = f"{checkpoint_folder(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
