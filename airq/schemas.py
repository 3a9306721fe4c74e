"""Declared types of the landed tables and of decoded API pages."""

from __future__ import annotations

from pyspark.sql import types as T

STATION_FIELDS = [
    T.StructField("location_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
]

STATIONS = T.StructType([*STATION_FIELDS, T.StructField("ingest_seq", T.LongType())])

STATIONS_CLEAN = T.StructType(STATION_FIELDS)

READINGS = T.StructType([
    T.StructField("date", T.DateType()),
    *STATION_FIELDS,
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

MEASUREMENTS = T.StructType([*READINGS.fields, T.StructField("loaded_at", T.TimestampType())])

PRESET_READINGS = T.StructType([T.StructField("sensor_id", T.LongType()), *READINGS.fields])

PROFILES = T.StructType([*STATION_FIELDS] + [T.StructField(p, T.DoubleType()) for p in ("no2", "o3", "pm10", "pm25")])

COUNTRY_CONFIG = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("europe", T.BooleanType()),
    T.StructField("csv_preset", T.BooleanType()),
])

API_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("monitor", T.BooleanType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Element types of page results, as the decoders extract them from the body.
COUNTRY_RESULT = "array<struct<id:bigint,code:string>>"
LOCATION_RESULT = (
    "array<struct<id:bigint,name:string,locality:string,isMonitor:boolean,"
    "country:struct<id:bigint,code:string,name:string>,"
    "coordinates:struct<latitude:double,longitude:double>,"
    "sensors:array<struct<id:bigint,name:string,"
    "parameter:struct<id:int,name:string,units:string,displayName:string>>>>>"
)
DAY_RESULT = "array<struct<value:double,period:struct<datetimeFrom:struct<utc:string>>>>"

SENSOR = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("parameter_id", T.IntegerType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("units", T.StringType()),
])
