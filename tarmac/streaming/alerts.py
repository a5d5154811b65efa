"""Alerts on devices whose wiring changes or that fall silent, raised as uploads arrive.

What is known of each device is one row: its latest report, when it was last heard of, and whether its
silence was told. Each upload's rows are first reduced to one per device on the tasks that read
them, then joined with these, which gives the next version of the table and the upload's alerts. A
device with a large share of all lines is one row in that join like any other.

Versions are numbered by the stream's batches. A batch that is repeated after a failure starts from the
version before it and writes the same folders again, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.device import device_reports
from tarmac.sources.csv import NO_SUCCESS_MARKER
from tarmac.sources.tables import DEVICE_UPLOADS_SCHEMA

#: A device that no upload has mentioned for so long is silent.
SILENT_DAYS = 20

# Versions of the device table that the stream leaves in place; a repeated batch needs the last one before it.
KEPT_VERSIONS = 2

DEVICES = T.StructType(
    [
        T.StructField("ind", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("configs", T.ArrayType(T.StringType())),
        T.StructField("heard_at", T.LongType()),
        T.StructField("uploaded_at", T.LongType()),
        T.StructField("silent", T.BooleanType()),
        T.StructField("alert", T.StringType()),
    ]
)
ALERTS = T.StructType([DEVICES[c] for c in ("ind", "uploaded_at", "alert", "configs")])


def after_upload(devices: DataFrame, upload: DataFrame, uploaded_at: int, silent_days: int = SILENT_DAYS, order: str = "compat") -> DataFrame:
    """The device table after one more upload, with the alert that it raises for a device, if any.

    ``upload`` holds the ``(uploaded_at, value)`` lines of the upload at ``uploaded_at``. Only lines that
    tell a device's wiring at a credible time count (``tarmac.operators.device.timely_configs``). Late
    reports show that a device is alive, but don't change its wiring. Reports of the same time are
    taken together. A device's first wiring raises no alert.
    """
    reports = device_reports(upload, order).groupBy("ind").agg(F.max(F.struct("reported_at", "configs")).alias("new"))
    both = devices.select("ind", F.struct("reported_at", "configs", "heard_at", "silent").alias("old")).join(reports, "ind", "full")
    newer = F.col("old").isNull() | (F.col("new.reported_at") > F.col("old.reported_at"))
    joined = F.sort_array(F.array_union("old.configs", "new.configs"))
    configs = F.when(newer, F.col("new.configs")).when(F.col("new.reported_at") == F.col("old.reported_at"), joined).otherwise(F.col("old.configs"))
    heard = F.col("new").isNotNull()
    silent = ~heard & (F.col("old.heard_at") + silent_days * 86_400 <= uploaded_at)
    changed = F.col("old").isNotNull() & (F.col("configs") != F.col("old.configs"))
    return both.withColumn("configs", configs).select(
        "ind",
        F.greatest("old.reported_at", "new.reported_at").alias("reported_at"),
        "configs",
        F.when(heard, F.lit(uploaded_at)).otherwise(F.col("old.heard_at")).cast("long").alias("heard_at"),
        F.lit(uploaded_at).cast("long").alias("uploaded_at"),
        silent.alias("silent"),
        F.when(changed, "changed").when(silent & ~F.col("old.silent"), "silent").alias("alert"),
    )


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """The versions in a folder that were written to their end, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def start_alerts_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    silent_days: int = SILENT_DAYS,
    order: str = "compat",
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start watching Parquet files of uploaded lines that arrive in ``source``; ``read_alerts`` takes the alerts.

    Uploads arrive oldest first, and the files of one upload together. Several uploads that wait at once
    are taken one after another. Each leaves its alerts under ``output``, and a device table there of
    which the last ``KEPT_VERSIONS`` batches' versions stay. ``available_now`` takes what is there and stops.
    """
    output = output.rstrip("/")
    marked = {name: "true" for name in NO_SUCCESS_MARKER}  # readers go by the marker
    made: list[list[str]] = []

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = [v for v in _complete(session, f"{output}/devices") if v.rsplit("=", 1)[1] < f"{batch_id:012d}"]
        devices = session.read.schema(DEVICES).parquet(before[-1]) if before else session.createDataFrame([], DEVICES)
        versions = []
        for n, row in enumerate(batch.select("uploaded_at").distinct().orderBy("uploaded_at").collect()):
            version, at = f"version={batch_id:012d}-{n:06d}", row.uploaded_at
            after = after_upload(devices, batch.where(F.col("uploaded_at") == at), at, silent_days, order)
            after.write.mode("overwrite").options(**marked).parquet(f"{output}/devices/{version}")
            devices = session.read.schema(DEVICES).parquet(f"{output}/devices/{version}")
            alerts = devices.where("alert is not null").select(*ALERTS.names)
            alerts.write.mode("overwrite").options(**marked).parquet(f"{output}/alerts/{version}")
            versions.append(f"{output}/devices/{version}")
        if versions:
            made.append(versions)
        while len(made) > KEPT_VERSIONS:
            for folder in made.pop(0):
                path = session.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    arriving = spark.readStream.schema(DEVICE_UPLOADS_SCHEMA).parquet(source).select("uploaded_at", "value").where("uploaded_at is not null")
    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """``(ind, uploaded_at, alert, configs)`` of all alerts so far: ``changed`` or ``silent``, with the wiring after the upload."""
    versions = _complete(spark, f"{output.rstrip('/')}/alerts")
    return spark.read.schema(ALERTS).parquet(*versions) if versions else spark.createDataFrame([], ALERTS)
