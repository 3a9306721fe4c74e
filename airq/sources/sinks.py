"""Writers for run outputs: Parquet tables and CSV exports.

Every write goes to a path the caller names (normally a fresh run folder
from :func:`airq.session.new_run_dir`) and fails if it exists, so a run
never deletes earlier output.  Outputs are folders of part files written in
parallel; nothing is funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"

# CSV as spreadsheet tools expect it: quotes doubled inside quoted fields,
# NULL as an empty field and the empty string as "", white space kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sort_measurements(df: DataFrame) -> DataFrame:
    """Readings ordered by country, station and date (range-partitioned sort), NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in ("country_code", "location_id", "date")])


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append batches with the same columns, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def write_parquet(df: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (range-sorted by ``sort_by`` when given) and return the stored table."""
    out = df.orderBy(*[F.asc_nulls_last(c) for c in sort_by]) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Write UTF-8 CSV with a header; with ``bom`` every part file starts with EF BB BF.

    The byte-order mark is written as the first character of the first
    column name, which gives each part file's header line the same bytes a
    'utf-8-sig' encoder would.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Reading back: an unquoted empty field is NULL, a quoted "" the empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


parquet_sink = write_parquet
csv_sink = write_csv


def csv_bom_export(df: DataFrame, path: str, cols: Sequence[str] | None = None) -> None:
    """Export ``cols`` (all by default) as CSV with a byte-order mark, for spreadsheet and BI tools."""
    write_csv(df.select(*(cols or df.columns)), path, bom=True)


def read_csv(spark, path: str, schema=None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, telling NULL from ''."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
