"""Wiring reports kept up to date as thermostat log files arrive.

Both streams read a folder of text files with Structured Streaming and apply
exactly the batch record logic (``tarmac.operators.device.wiring_records``), so
a stream and a batch run over the same lines agree.

* ``start_histogram_stream`` keeps the running count per label in the
  checkpoint's state store and republishes the whole (small) histogram after
  every micro-batch. A restarted query resumes from the checkpoint: files
  already counted are not read again and no file is skipped.
* ``start_records_stream`` appends wiring records to a Parquet table through
  the file sink, whose commit log makes every file's records appear exactly
  once across stops and restarts.
* ``start_daily_stream`` counts pin sets per day of their report time with an
  event-time watermark, appending each day once it can no longer change.

Invalid wiring lines are dropped whole; a stream should not stop on one bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import device as D
from tarmac.operators import device as OD
from tarmac.sources.csv import NO_SUCCESS_MARKER
from tarmac.sources.tables import DEVICE_LINES_SCHEMA


# Versions of the histogram that its stream leaves in place.
KEPT_VERSIONS = 3

# How far a device's clock may run ahead of a file's arrival.
AHEAD = "1 day"


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _arriving_lines(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(DEVICE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_histogram_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    order: str = "compat",
    files_per_batch: int | None = None,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start the running wiring histogram over text files arriving in ``source``.

    After each micro-batch the complete histogram ``(config, cnt)`` is written to a
    folder of its own under ``output``; ``read_histogram`` takes the newest
    complete one, so readers never meet a gap. The last ``KEPT_VERSIONS`` that
    this query wrote stay for readers that have begun. Rewriting a batch after a
    failure gives the same version, so the sink is idempotent. Each version
    holds all labels: with many of them, choose a longer ``interval``. ``available_now`` processes the files
    present at start and stops.
    """
    records = OD.wiring_records(_arriving_lines(spark, source, files_per_batch), order, "drop")
    counts = records.groupBy("config").count().withColumnRenamed("count", "cnt")

    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output.rstrip('/')}/version={batch_id:012d}"
        marked = {name: "true" for name in NO_SUCCESS_MARKER}  # readers go by the marker
        batch.write.mode("overwrite").options(**marked).parquet(folder)
        written.append(folder)
        while len(written) > KEPT_VERSIONS:
            path = _path(spark, written.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_records_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    order: str = "compat",
    files_per_batch: int | None = None,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start appending ``(ind, config, email, postal_code)`` records of arriving files to
    the Parquet table at ``output``, exactly once per input file."""
    records = OD.wiring_records(_arriving_lines(spark, source, files_per_batch), order, "drop")
    writer = records.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output)


def _from_the_future(ahead: str) -> Column:
    """Whether a line's report time lies more than ``ahead`` after the arrival of its file."""
    reported = F.try_to_timestamp(F.get_json_object(D.payload(F.col("value")), "$.reported_at"))
    return F.coalesce(reported > F.col("_metadata.file_modification_time") + F.expr(f"INTERVAL {ahead}"), F.lit(False))


def start_future_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    ahead: str = AHEAD,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start appending the lines that ``start_daily_stream`` leaves out for their report time to
    text files at ``output``, to be mended and sent again."""
    lines = _arriving_lines(spark, source, None).where(_from_the_future(ahead)).select("value")
    writer = lines.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output)


def start_daily_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    lateness: str = "2 days",
    order: str = "compat",
    files_per_batch: int | None = None,
    available_now: bool = False,
    interval: str = "30 seconds",
    ahead: str = AHEAD,
) -> StreamingQuery:
    """Start counting pin sets per UTC day of ``reported_at`` and label over arriving files.

    The event-time watermark trails the latest report time seen by
    ``lateness``. A day's counts are appended to the Parquet table at ``output``
    once the watermark has passed the end of that day, so every appended row
    is final and the per-day state is dropped. Lines whose report time is
    already behind the watermark when they arrive are not counted; lines
    without a report time never are.

    A line dated more than ``ahead`` after its file arrived would close all days before it, so such
    lines are left out; ``start_future_stream`` collects them.
    """
    lines = _arriving_lines(spark, source, files_per_batch)
    dated = OD.dated_records(lines.where(~_from_the_future(ahead)).select("value"), order)
    counts = (
        dated.withWatermark("reported_at", lateness)
        .groupBy(F.window("reported_at", "1 day"), "config")
        .agg(F.count(F.lit(1)).alias("sets"))
        .select(OD.utc_day(F.col("window.start")).alias("day"), "config", "sets")
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(output)


def read_histogram(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete histogram that a histogram stream has published."""
    pattern = _path(spark, f"{output.rstrip('/')}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = sorted(status.getPath().getParent().toString() for status in found or [])
    if not versions:
        raise FileNotFoundError(f"no histogram has been published at {output} yet")
    return spark.read.parquet(versions[-1])


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """The final per-day counts a daily stream has appended."""
    return spark.read.parquet(output)


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """The committed records of a records stream (the file sink's log hides partial writes)."""
    return spark.read.parquet(output)
