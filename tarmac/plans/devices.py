"""Thermostat wiring reports over the ``device_lines`` log.

A wiring line mentions ``hvac_pins``; it is split at its first comma into a
device id and a JSON document, and each ``objects[*].value.hvac_pins`` string
becomes one pin set: upper-cased, split on commas, empty tokens and repeats
dropped. Sets are labelled by joining their tokens with ``-`` (see
``tarmac.functions.device.config_label`` for the label orders). Malformed
wiring lines are either dropped whole or fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.device import count_line
from tarmac.operators import device as OD
from tarmac.operators.approx import distinct_estimate
from tarmac.operators.ordering import number_rows
from tarmac.operators.uploads import load_uploads, read_reports
from tarmac.sources.scratch import new_run_folder
from tarmac.sources.tables import read_table
from tarmac.sources.csv import NO_SUCCESS_MARKER

# Lines of the log that mention the wiring field.
DEVICE_MARKER_LINES_SQL = """
SELECT value FROM device_lines WHERE position('hvac_pins' IN value) > 0
"""

# Marker lines split at the first comma.
DEVICE_LINE_SPLIT_SQL = """
SELECT CASE WHEN position(',' IN value) > 0
            THEN substr(value, 1, position(',' IN value) - 1) ELSE value END AS ind,
       CASE WHEN position(',' IN value) > 0
            THEN substr(value, position(',' IN value) + 1) END AS payload
FROM device_lines WHERE position('hvac_pins' IN value) > 0
"""


def histogram(records: DataFrame) -> DataFrame:
    """``(config, cnt)`` of wiring records, most common first, then label order."""
    return OD.config_histogram(records)


def histogram_lines(hist: DataFrame) -> DataFrame:
    """``(pos, line)``: the histogram as ``<config>, <cnt>`` lines numbered in report order."""
    numbered = number_rows(hist, [F.desc("cnt"), F.asc("config")])
    return numbered.select("pos", count_line(F.col("config"), F.col("cnt")).alias("line"))


def device_counts_estimate(records: DataFrame) -> DataFrame:
    """``(config, devices_est, sets)``: sketched distinct devices and exact record count per label."""
    return records.groupBy("config").agg(
        distinct_estimate(F.col("ind")).alias("devices_est"), F.count(F.lit(1)).alias("sets")
    )


def quarantine_invalid(lines: DataFrame, folder: str) -> DataFrame:
    """Write the malformed wiring lines to ``folder`` as text and return the lazy
    ``(value, valid)`` classification of every marker line.

    Only malformed lines are written, so the quarantine stays a small fraction of
    the log; every task writes its own files. The returned classification parses
    the log again when it is evaluated, which costs less than writing a second
    copy of a large log.
    """
    OD.malformed_lines(lines).write.mode("overwrite").options(**NO_SUCCESS_MARKER).text(folder)
    return OD.classify_lines(lines)


# --- Query forms over a folder of Parquet tables ------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_lines")


def wiring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log, dealt out first where it comes in so few splits that most of the cluster would idle."""
    lines, slots = _lines(spark, folder), spark.sparkContext.defaultParallelism
    return OD.spread(lines, slots) if lines.rdd.getNumPartitions() * 4 <= slots else lines


def device_marker_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.marker_lines(_lines(spark, folder))


def device_line_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.split_lines(OD.marker_lines(_lines(spark, folder)))


def device_json_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.valid_documents(wiring_lines(spark, folder))


def device_pin_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.pin_lists(wiring_lines(spark, folder))


def device_contacts_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.contacts(wiring_lines(spark, folder))


def pin_token_sets_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.token_sets(wiring_lines(spark, folder))


def device_line_validation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Classify marker lines and quarantine the malformed ones in a fresh shared folder."""
    return quarantine_invalid(wiring_lines(spark, folder), new_run_folder(spark, "quarantine"))


def device_configs_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.wiring_records(wiring_lines(spark, folder), "compat")


def device_configs_sorted_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.wiring_records(wiring_lines(spark, folder), "sorted")


def device_config_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(OD.wiring_records(wiring_lines(spark, folder), "compat"))


def device_config_histogram_sorted_query(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(OD.wiring_records(wiring_lines(spark, folder), "sorted"))


def device_config_histogram_legacy_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.legacy_label_histogram(wiring_lines(spark, folder))


def device_config_device_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.config_device_counts(OD.wiring_records(wiring_lines(spark, folder), "compat"))


def device_config_device_counts_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    return device_counts_estimate(OD.wiring_records(wiring_lines(spark, folder), "compat"))


def device_latest_configs_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.latest_configs(wiring_lines(spark, folder), "compat")


def device_config_daily_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.daily_counts(wiring_lines(spark, folder), "compat")


def device_config_periods_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.config_periods(read_table(spark, folder, "device_uploads"))


def device_reporting_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.reporting_sessions(read_table(spark, folder, "device_uploads"))


def device_wiring_at_upload_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.wiring_at_upload(read_table(spark, folder, "device_uploads"))


def device_reports_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads, one at a time, into a fresh table in the shared folder and read it."""
    table = new_run_folder(spark, "device-reports")
    load_uploads(read_table(spark, folder, "device_uploads"), table)
    return read_reports(spark, table)


def frequent_pin_combinations_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.frequent_combinations(wiring_lines(spark, folder))


def device_email_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    return OD.email_groups(OD.contacts(wiring_lines(spark, folder)))


def device_histogram_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return histogram_lines(histogram(OD.wiring_records(wiring_lines(spark, folder), "compat")))
