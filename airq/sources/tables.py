"""Readers that give every landed table its declared types.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``.
Readers select the declared columns by name (so Parquet prunes the rest),
cast them, and turn NaN into NULL once so later rules never see it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq import schemas
from airq.functions import nan_to_null

DAY_NANOS = 86_400_000_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return parquet_scan(spark, table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset as stored; the readers below add declared types.

    Nanosecond timestamps, which other tools write, arrive as whole numbers,
    whatever the session's settings are.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
    return _scan_with_nanoseconds(spark, path)


def _scan_with_nanoseconds(spark: SparkSession, path: str) -> DataFrame:
    # The setting can't be given to one reader, but a scan keeps that of the session it was made in; the union with no rows brings it into `spark`.
    reader = spark.newSession()
    reader.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    scan = reader.read.parquet(path)
    return spark.createDataFrame([], scan.schema).unionByName(scan)


def read_earlier_run(spark: SparkSession, path: str) -> DataFrame:
    """Readings that an earlier download run left as Parquet, its days stored as nanosecond timestamps.

    Days come as dates in any session time zone, and NaN as NULL; texts and repeated rows stay as they are.
    """
    return conform_measurements(_scan_with_nanoseconds(spark, path), keep_loaded_at=False)


def _as_date(df: DataFrame, name: str) -> Column:
    """A day column as DATE whatever the writer stored.

    pandas writes days as nanosecond timestamps; they arrive as longs.
    """
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.DateType):
        return c
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if isinstance(kind, T.LongType):
        # Whole-number arithmetic: a double can't hold every nanosecond, and a timestamp would depend on the session's time zone.
        return F.date_from_unix_date(F.expr(f"(`{name}` - pmod(`{name}`, {DAY_NANOS})) div {DAY_NANOS}").cast("int"))
    return F.try_to_date(c.cast("string"), "yyyy-MM-dd")


def _conform(df: DataFrame, schema: T.StructType, double_nan: bool = True) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DateType):
            c = _as_date(df, f.name)
        elif isinstance(f.dataType, T.TimestampType) and isinstance(df.schema[f.name].dataType, T.LongType):
            c = F.timestamp_micros(F.floor(F.col(f.name) / 1000))
        else:
            c = F.col(f.name).cast(f.dataType)
            if double_nan and isinstance(f.dataType, T.DoubleType):
                c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def conform_stations(df: DataFrame) -> DataFrame:
    return _conform(df, schemas.STATIONS)


def conform_measurements(df: DataFrame, keep_loaded_at: bool = True) -> DataFrame:
    """Declared types for daily readings; NaN in value or coordinates becomes NULL."""
    schema = schemas.MEASUREMENTS if keep_loaded_at else schemas.READINGS
    return _conform(df, schema)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names so ' PM25' and 'pm25' meet."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform_profiles(df: DataFrame, features: tuple[str, ...] | None = None) -> DataFrame:
    """Station columns plus the feature columns present (all by default), NaN as NULL."""
    df = normalize_column_names(df)
    station = [f.name for f in schemas.STATION_FIELDS]
    present = [c for c in df.columns if c not in station and c in (features or df.columns)]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STATION_FIELDS]
    cols = [nan_to_null(c).alias(n) if n in ("latitude", "longitude") else c for c, n in zip(cols, station)]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in present]
    return df.select(*cols)


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_stations(read_table(spark, tables_dir, "stations"))


def read_measurements(spark: SparkSession, tables_dir: str, keep_loaded_at: bool = True) -> DataFrame:
    return conform_measurements(read_table(spark, tables_dir, "measurements_daily"), keep_loaded_at)


def read_preset_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings of the three-country preset, one row per sensor and day."""
    return _conform(read_table(spark, tables_dir, "preset_readings"), schemas.PRESET_READINGS)


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_profiles(read_table(spark, tables_dir, "station_profiles"))


def read_country_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "country_config"), schemas.COUNTRY_CONFIG)


def read_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(read_table(spark, tables_dir, "api_responses"), schemas.API_RESPONSES)
