"""Load uploaded log lines into a table divided by day.

The table's folder holds ``reports``, divided by ``day`` and ``uploaded_at``, and ``quarantine``, the
malformed lines as they came, divided by ``uploaded_at``. Loading an upload replaces exactly its own
parts, so an upload can be loaded again, also after a load that broke off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.device import typed_reports
from tarmac.sources.scratch import written

_DIGEST = T.StructField("digest", T.BinaryType())
REPORTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("ind", T.StringType()),
        T.StructField("reported_at", T.LongType()),
        T.StructField("configs", T.ArrayType(T.StringType())),
        T.StructField("email", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        _DIGEST,
        T.StructField("day", T.DateType()),
        T.StructField("uploaded_at", T.LongType()),
    ]
)
QUARANTINE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType()), _DIGEST, T.StructField("uploaded_at", T.LongType())])


def _stored(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing was loaded yet


def load_upload(upload: DataFrame, table: str) -> None:
    """Load the lines of one upload, ``(line_id, uploaded_at, value)``, into the table at folder ``table``.

    Uploads are loaded oldest first. A line that came before, in this upload or an earlier one, is
    left out: of equal lines the first upload's smallest ``line_id`` stays. An upload without lines
    changes nothing. Loading one again gives the same table.

    Equal lines tell the same day, so a line is only looked up in the days that the upload tells of,
    and among lines without a usable time: a time too far ahead of one upload can be usable in the next.
    """
    spark = upload.sparkSession
    first = upload.groupBy("uploaded_at", "value").agg(F.min("line_id").alias("line_id"))
    typed = written(typed_reports(first).withColumn("digest", F.unhex(F.sha2("value", 256))), "upload")
    found = typed.select("uploaded_at", "day").distinct().collect()
    times, days = {row.uploaded_at for row in found}, [row.day for row in found if row.day]
    if not times:
        return
    if len(times) > 1:
        raise ValueError("lines of several uploads; load them one at a time, oldest first")
    reports, quarantine = f"{table.rstrip('/')}/reports", f"{table.rstrip('/')}/quarantine"
    earlier = F.col("uploaded_at") < times.pop()
    known = _stored(spark, reports, REPORTS).where(earlier & (F.col("day").isNull() | F.col("day").isin(days)))
    bad = _stored(spark, quarantine, QUARANTINE).where(earlier)
    for lines, schema, seen, folder, parts in (
        (typed.where("valid"), REPORTS, known, reports, ["day", "uploaded_at"]),
        (typed.where("not valid"), QUARANTINE, bad, quarantine, ["uploaded_at"]),
    ):
        new = lines.join(seen.select("digest"), "digest", "left_anti").select(*schema.names)
        # Lines of a day go to few files, but a large day is still shared by several tasks.
        new.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)


def load_uploads(uploads: DataFrame, table: str) -> None:
    """Load a log of many uploads one after another, oldest first."""
    for row in uploads.select("uploaded_at").distinct().orderBy("uploaded_at").collect():
        load_upload(uploads.where(F.col("uploaded_at") == row.uploaded_at), table)


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """``(line_id, ind, reported_at, day, configs, email, postal_code)`` of every line that was loaded.

    Conditions on ``day`` decide which parts of the table are read.
    """
    return _stored(spark, f"{table.rstrip('/')}/reports", REPORTS).select("line_id", "ind", "reported_at", "day", "configs", "email", "postal_code")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """``(line_id, uploaded_at, value)`` of the malformed lines."""
    return _stored(spark, f"{table.rstrip('/')}/quarantine", QUARANTINE).select("line_id", "uploaded_at", "value")
