"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes (broadcast below the threshold, sort-merge above), coalesces
# small shuffle partitions and splits skewed ones; UTC keeps dates literal.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Other tools store days as nanosecond timestamps; the readers turn these numbers into dates.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "airq.output.dir"


def build_session(master: str | None = None, app_name: str = "airq", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming progress, lineage cuts and run outputs live below it, so they
    survive the loss of any executor.  The cluster must name it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its state in a fresh local folder.
        root = tempfile.mkdtemp(prefix="airq-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where run outputs go: ``airq.output.dir`` or a folder under the checkpoint root."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/airq-output"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    root = base.rstrip("/") if base else output_root(spark)
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def finish_run(run: str, spark: SparkSession, job: str | None = None) -> None:
    """Log a run whose outputs are complete, so that readers find it: beside the run, or with the runs of ``job`` if it lies elsewhere."""
    job = f"{output_root(spark)}/{job}" if job else run.rpartition("/")[0]
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    done.write.mode("append").parquet(f"{job}/finished")


def latest_run(spark: SparkSession, job: str, base: str | None = None) -> str:
    """The folder of the newest finished run of ``job``; runs that broke off are never returned."""
    root = base.rstrip("/") if base else output_root(spark)
    return spark.read.parquet(f"{root}/{job}/finished").agg(F.max_by("run", "finished_at")).first()[0]


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the stored copy.

    Used where several small aggregates read one intermediate table: they then
    scan the stored rows instead of re-running the plan that made them, and a
    lost executor does not force that plan to run again.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return df.checkpoint(eager=True)


def keep_table(df):
    """Write ``df`` as Parquet below the shared checkpoint folder and return the stored copy.

    Like :func:`cut_lineage`, for tables that several later steps read in part:
    each takes only the columns it needs.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
