"""Streaming jobs: readings and API pages processed as they land.

Each job reads a folder (or glob) of landed Parquet files as a stream, keeps
its progress in a checkpoint under the shared checkpoint folder and commits
its result table once per micro-batch (see :mod:`airq.streaming.state`).
With ``trigger(availableNow=True)`` a run processes everything landed so
far and stops; started again from the same folder it resumes where it left
off, so no reading is lost or counted twice.

Statistics over cleaned readings depend on per-series outlier fences, which
move when a series gains rows.  A micro-batch therefore marks the series it
touches, finds every statistics group holding rows of those series, and
recomputes just those groups from the stored readings (all landed rows,
late ones included); other groups stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import schemas
from airq.config import EUROPE, READING_COLUMNS, V2, WHO_DAILY_LIMITS
from airq.functions import limit_of, normalize_parameter
from airq.operators import audits, cleaning, ingest, summaries
from airq.operators.enrich import enrich_readings
from airq.session import checkpoint_root, keep_table
from airq.sources import pages
from airq.sources.partitioned import PartitionedTable, buckets
from airq.sources.tables import conform_measurements, read_country_config, read_stations, table_path
from airq.streaming.state import VersionedTable, replace_groups

SERIES = ["location_id", "parameter"]
#: Landed files a micro-batch takes at most; what is left waits for the next one.
FILES_PER_TRIGGER = 1_000
#: Changes with the way jobs store their state; a job then starts anew in another folder.
LAYOUT = "checked readings by partition: "


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so a restart resumes it."""
    digest = hashlib.sha1(f"{LAYOUT}{source}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}/{digest}"


def read_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet file stream; ``files_per_trigger=None`` takes everything landed since the last trigger."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, state: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


BUCKETS = 64


def _bucket() -> Column:
    """Hash bucket of a station id; the stored readings are partitioned by it."""
    return F.pmod(F.xxhash64("location_id"), F.lit(BUCKETS)).cast("int")


def _land_readings(spark: SparkSession, source: str, state: str, files_per_trigger: int) -> DataFrame:
    """Copy landed readings that pass the row rules into the stream's own store exactly once (file sink with its commit log).

    The row rules look at one reading alone, so they are applied here once
    and not each time the store is read.  The store is partitioned by station
    bucket, so a micro-batch reads only the buckets of the series it touches.
    Each bucket is written by a task of its own: what a task sorts is a share
    of the readings, however large the landed files are.
    """
    store = f"{state}/readings"
    landed = conform_measurements(read_stream(spark, source, schemas.MEASUREMENTS, files_per_trigger), False)
    stream = cleaning.apply_row_rules(landed, V2).withColumn("bucket", _bucket())
    query = (
        stream.repartitionById(BUCKETS, "bucket").writeStream.format("parquet").option("path", store).partitionBy("bucket")
        .option("checkpointLocation", f"{state}/landing-checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(store)


def _in_months(months: list) -> Column:
    """Dates inside any of the given months, as ranges Parquet statistics can skip files on."""
    cond = F.lit(False)
    for first in months:
        cond = cond | F.col("date").between(F.lit(first), F.last_day(F.lit(first)))
    return cond


def refresh_clean_groups(stored: DataFrame, batch: DataFrame, stations_clean: DataFrame, keys: list[str],
                         summarize: Callable[[DataFrame], DataFrame], fences: PartitionedTable,
                         batch_id: int) -> tuple[DataFrame, DataFrame] | None:
    """Groups of ``keys`` that ``batch`` changes, and their statistics over all stored readings.

    ``stored`` holds every landed reading that passes the row rules, the batch
    included.  The series a batch touches get new fences from their full
    history (read from their buckets only); a group changes when it gains a
    row or holds a row whose kept-or-dropped status the new fences flip.
    Those groups are recomputed from the months they cover, with every
    series' current fences.  Touched series and changed groups are small
    beside the readings and stored, as several steps need them.
    """
    batch_rows = cleaning.keep_valid_stations(batch, stations_clean)
    touched = keep_table(batch_rows.select(*SERIES).distinct())
    buckets = [r["b"] for r in touched.select(_bucket().alias("b")).distinct().collect()]
    if not buckets:
        return None
    # Touched series belong to valid stations.
    series_rows = stored.where(F.col("bucket").isin(buckets)).join(touched, SERIES, "left_semi")
    held_in = fences.parts_of(touched)
    old_fences = fences.read(held_in, before=batch_id)
    fences.update(touched, batch_id, lambda old: replace_groups(old, cleaning.series_fences(series_rows), touched, SERIES))
    value = F.col("value")
    if old_fences is None:
        changed = series_rows  # the batch is among them
    else:
        old = old_fences.select(*SERIES, F.col("lower").alias("old_lower"), F.col("upper").alias("old_upper"))
        checked = series_rows.join(fences.read(held_in), SERIES).join(old, SERIES, "left")
        now_in = value.between(F.col("lower"), F.col("upper"))
        was_in = value.between(F.col("old_lower"), F.col("old_upper"))
        flipped = checked.where(F.col("old_lower").isNull() | (now_in != was_in))
        changed = flipped.select(*READING_COLUMNS).unionByName(batch_rows.select(*READING_COLUMNS))
    groups = keep_table(enrich_readings(changed, V2).select(*keys, F.trunc("date", "month").alias("_month")).distinct())
    months = [r["_month"] for r in groups.select("_month").distinct().collect()]
    affected = groups.select(*keys).distinct()
    window = cleaning.keep_valid_stations(stored.where(_in_months(months)), stations_clean)
    in_groups = enrich_readings(window, V2).join(affected, keys, "left_semi")
    current = fences.read()
    kept = in_groups.join(current, SERIES).where(value.between(F.col("lower"), F.col("upper"))).select(*in_groups.columns)
    return affected, summarize(kept)


def _clean_statistics_stream(spark: SparkSession, source: str, stations_clean: DataFrame, state: str, keys: list[str],
                             summarize: Callable[[DataFrame], DataFrame], files_per_trigger: int) -> DataFrame:
    stored = _land_readings(spark, source, state, files_per_trigger)
    result = PartitionedTable(spark, f"{state}/result", buckets(keys))
    fences = PartitionedTable(spark, f"{state}/fences", buckets(SERIES))
    stations_clean = stations_clean.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if result.committed(batch_id) or batch.isEmpty():
            return
        refreshed = refresh_clean_groups(stored, batch, stations_clean, keys, summarize, fences, batch_id)
        if refreshed is None:
            return
        affected, fresh = refreshed
        result.update(affected, batch_id, lambda old: replace_groups(old, fresh, affected, keys))

    # One refresh per trigger over all newly stored files (a landing batch writes one file per bucket).
    _run(read_stream(spark, f"{state}/readings", stored.schema, None), state, handle)
    stations_clean.unpersist()
    out = result.read()
    return out if out is not None else summarize(enrich_readings(
        spark.createDataFrame([], schemas.READINGS), V2))


def monthly_exceedance_stream(spark: SparkSession, source: str, stations_clean: DataFrame, state: str,
                              files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Monthly country statistics kept current as readings land, late rows included."""
    return _clean_statistics_stream(spark, source, stations_clean, state, list(summaries.MONTH_KEYS),
                                    summaries.monthly_exceedance, files_per_trigger)


def daily_country_means_stream(spark: SparkSession, source: str, stations_clean: DataFrame, state: str,
                               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Daily national means kept current as readings land, late rows in their own day."""
    return _clean_statistics_stream(spark, source, stations_clean, state, ["country_code", "date", "parameter"],
                                    summaries.daily_country_means, files_per_trigger)


def _folded_stream(spark: SparkSession, rows: DataFrame, state: str, keys: list[str], fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``fold(all rows so far)``, one row per key, in a table that is its own state.

    ``fold`` has to give the same result when rows are folded in parts first.
    The stream itself remembers nothing, so what it holds in memory doesn't
    grow; a micro-batch reads and writes only the partitions of its keys.
    """
    result = PartitionedTable(spark, f"{state}/result", buckets(keys))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = fold(batch).persist()
        result.update(new, batch_id, lambda old: new if old is None else fold(old.unionByName(new)))
        new.unpersist()

    _run(rows, state, handle)
    out = result.read()
    return out if out is not None else spark.createDataFrame([], rows.schema)


def exceedance_alerts_stream(spark: SparkSession, source: str, stations_clean: DataFrame, state: str,
                             files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Readings above the WHO limit that pass the row checks and belong to a valid station.

    Copies of one (station, parameter, day, value) are one alert with the
    smallest country code and earliest landing, however late a copy lands.
    """
    readings = read_stream(spark, source, schemas.MEASUREMENTS, files_per_trigger)
    conformed = conform_measurements(readings, True)
    checked = cleaning.apply_row_rules(conformed.select(*READING_COLUMNS, "loaded_at"), V2)
    valid = checked.join(stations_clean.select("location_id"), "location_id", "inner")
    limit = limit_of("parameter", WHO_DAILY_LIMITS)
    keys = ["location_id", "parameter", "date", "value"]
    above = valid.where(F.col("value") > limit).select(*keys, "country_code", "loaded_at", limit.cast("double").alias("limit"))
    fold = lambda rows: rows.groupBy(*keys).agg(
        F.min("country_code").alias("country_code"), F.min("loaded_at").alias("loaded_at"), F.first("limit").alias("limit"))
    return _folded_stream(spark, above, state, keys, fold)


def latest_reading_stream(spark: SparkSession, source: str, state: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Latest day, its largest value and latest landing per station and parameter."""
    readings = conform_measurements(read_stream(spark, source, schemas.MEASUREMENTS, files_per_trigger), True)
    rows = readings.where(F.col("date").isNotNull() & F.col("value").isNotNull()).select(
        "location_id", normalize_parameter("parameter").alias("parameter"), F.col("date").alias("last_date"), "value", "loaded_at"
    )
    fold = lambda rows: rows.groupBy(*SERIES).agg(
        F.max(F.struct("last_date", "value")).alias("_v"), F.max(F.struct("last_date", "loaded_at")).alias("_t")
    ).select(*SERIES, "_v.last_date", "_v.value", "_t.loaded_at")
    return _folded_stream(spark, rows, state, SERIES, fold)


def cleaning_audit_stream(spark: SparkSession, source: str, stations: DataFrame, state: str,
                          files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stage and rejection counts of the cleaning, kept current as readings land.

    Rows that fail a row rule are counted once and for all.  The others may
    pass or fail the outlier fences of their series, which move with every new
    value: how often each value of a series occurred is stored, and a series
    that gains readings is counted anew from there.  Stations are judged when
    the result is made up, so later listings need no correction.
    """
    failed = VersionedTable(spark, f"{state}/failed")
    values = PartitionedTable(spark, f"{state}/values", buckets(SERIES))
    series = PartitionedTable(spark, f"{state}/series", buckets(SERIES))
    n = F.sum("n").alias("n")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = conform_measurements(batch, False).select(
            "location_id", normalize_parameter("parameter").alias("parameter"), "value", cleaning.failed_row_rule(V2).alias("reason"), F.lit(1).cast("long").alias("n"))
        counts, before = tagged.where("reason is not null").groupBy("reason").agg(n), failed.read_before(batch_id)
        failed.commit(counts if before is None else before.unionByName(counts).groupBy("reason").agg(n), batch_id)
        passed = tagged.where("reason is null").groupBy(*SERIES, "value").agg(n).persist()
        values.update(passed, batch_id, lambda old: passed if old is None else old.unionByName(passed).groupBy(*SERIES, "value").agg(n))
        touched = passed.select(*SERIES).distinct()
        series.update(touched, batch_id, lambda old: replace_groups(old, _inside_fences(values.read(values.parts_of(touched)).join(touched, SERIES, "left_semi")), touched, SERIES))
        passed.unpersist()

    _run(read_stream(spark, source, schemas.MEASUREMENTS, files_per_trigger), state, handle)
    stations_clean = cleaning.clean_stations(stations)
    counted, rejected = series.read(), failed.read()
    by_reason = spark.createDataFrame([], "reason string, rows bigint")
    if rejected is not None:
        by_reason = by_reason.unionByName(rejected.select("reason", F.col("n").alias("rows")))
    if counted is not None:
        valid = counted.join(stations_clean.select("location_id", F.lit(True).alias("valid")), "location_id", "left")
        outcome = F.explode(F.array(
            F.struct(F.lit("iqr").alias("reason"), (F.col("n") - F.col("inside")).alias("rows")),
            F.struct(F.when(F.col("valid").isNull(), "station").alias("reason"), F.col("inside").alias("rows")),
        )).alias("outcome")
        by_reason = by_reason.unionByName(valid.select(outcome).groupBy("outcome.reason").agg(F.sum("outcome.rows").alias("rows")))
    return audits.station_stage_counts(stations).unionByName(audits.reading_stages_from_reasons(by_reason))


def _inside_fences(values: DataFrame) -> DataFrame:
    """Readings of each series, and how many lie inside its fences, from the number `n` of each of its values."""
    quartiles = values.groupBy(*SERIES).agg(F.percentile("value", [0.25, 0.75], F.col("n")).alias("q"))
    reach = V2.iqr_multiplier * (F.col("q")[1] - F.col("q")[0])
    inside = F.col("value").between(F.col("q")[0] - reach, F.col("q")[1] + reach)
    return values.join(quartiles, SERIES).groupBy(*SERIES).agg(F.sum("n").alias("n"), F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("inside"))


def ingest_pages_stream(spark: SparkSession, source: str, config: DataFrame, state: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> dict[str, DataFrame]:
    """Stations and readings of the European download, kept current as pages land.

    Each micro-batch adds its usable pages to those stored, and readers take
    the latest attempt of a request page, so no page body is written twice;
    failed, truncated and repeated attempts change nothing.  The station list is
    derived again from the location pages (one row per station).  Readings
    are rebuilt only for the sensors whose day pages changed in the batch or
    whose station or sensor listing changed; every other sensor's readings
    are kept as stored.
    """
    landed = VersionedTable(spark, f"{state}/usable_pages")
    stations_table = VersionedTable(spark, f"{state}/stations")
    sensors_table = VersionedTable(spark, f"{state}/sensors")
    readings_table = PartitionedTable(spark, f"{state}/readings", buckets(["sensor_id"]))
    config = config.cache()
    sensor_cols = ["sensor_id", "location_id", "parameter", "unit"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if readings_table.committed(batch_id) or batch.isEmpty():
            return
        incoming = pages.latest_pages(batch)
        landed.commit(incoming, batch_id)
        stored = landed.read_all()
        ranked = ingest.first_n_per_country(ingest.qualifying_stations(stored, config, EUROPE),
                                            EUROPE.stations_per_country)
        stations = ingest.ingest_stations(ranked)
        listing = ingest.explode_sensors(ranked, EUROPE).join(stations, "location_id")
        previous = sensors_table.read_before(batch_id)
        stations_table.commit(stations, batch_id)
        sensors_table.commit(listing, batch_id)
        listing, stations = sensors_table.read(), stations_table.read()
        # Sensors to rebuild: day pages that changed, and listings that appeared, vanished or changed.
        changed = incoming.where(F.col("endpoint") == "days").select(F.col("entity_id").alias("sensor_id"))
        if previous is None:
            moved = listing.select("sensor_id")
        else:
            cols = listing.columns
            moved = listing.select(*cols).exceptAll(previous.select(*cols)).select("sensor_id").unionByName(
                previous.select(*cols).exceptAll(listing.select(*cols)).select("sensor_id"))
        affected = changed.unionByName(moved).distinct()
        days = stored.join(affected.withColumnRenamed("sensor_id", "entity_id"), "entity_id", "left_semi")
        fresh = ingest.denormalize_readings(pages.decode_daily_values(days), listing.select(*sensor_cols), stations,
                                            EUROPE, keep_sensor=True)
        readings_table.update(affected, batch_id, lambda old: replace_groups(old, fresh, affected, ["sensor_id"]))

    stream = read_stream(spark, source, schemas.API_RESPONSES, files_per_trigger)
    _run(stream, state, handle)
    config.unpersist()
    readings = readings_table.read()
    return {"stations": stations_table.read(),
            "measurements_daily": readings.drop("sensor_id") if readings is not None else None}


def _readings_source(tables_dir: str) -> str:
    return table_path(tables_dir, "measurements_daily") + "*"


def stream_monthly_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly country statistics maintained over the readings table read as a stream."""
    source = _readings_source(tables_dir)
    stations = cleaning.clean_stations(read_stations(spark, tables_dir))
    return monthly_exceedance_stream(spark, source, stations, state_dir(spark, "monthly_exceedance", source))


def stream_daily_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily national means maintained over the readings table read as a stream."""
    source = _readings_source(tables_dir)
    stations = cleaning.clean_stations(read_stations(spark, tables_dir))
    return daily_country_means_stream(spark, source, stations, state_dir(spark, "daily_country_means", source))


def stream_exceedance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WHO exceedance alerts over the readings table read as a stream."""
    source = _readings_source(tables_dir)
    stations = cleaning.clean_stations(read_stations(spark, tables_dir))
    return exceedance_alerts_stream(spark, source, stations, state_dir(spark, "exceedance_alerts", source))


def stream_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after each cleaning rule, over the readings table read as a stream."""
    source = _readings_source(tables_dir)
    return cleaning_audit_stream(spark, source, read_stations(spark, tables_dir), state_dir(spark, "cleaning_audit", source))


def stream_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading per station and pollutant over the readings table read as a stream."""
    source = _readings_source(tables_dir)
    return latest_reading_stream(spark, source, state_dir(spark, "latest_reading", source))


def stream_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the European download over the landed pages read as a stream."""
    source = table_path(tables_dir, "api_responses") + "*"
    config = read_country_config(spark, tables_dir)
    return ingest_pages_stream(spark, source, config, state_dir(spark, "ingest_pages", source))["measurements_daily"]
