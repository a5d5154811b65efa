"""Publishing reports and reading back what was published.

These run a report, write it where a downstream reader picks it up (a fresh
folder under the session's shared folder), and return the file's content as
a DataFrame, so the published form can be checked against the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.device import count_line
from tarmac.operators import device as OD
from tarmac.plans import airports as A
from tarmac.plans.devices import histogram, wiring_lines
from tarmac.sources.csv import read_csv_rows, register_views, sql_to_csv, write_csv
from tarmac.sources.scratch import new_run_folder
from tarmac.sources.tables import read_table
from tarmac.sources.text import read_lines_numbered, write_lines


def report_sql_to_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the airport tables as views, write the top identifier SQL report as
    one headed CSV file and read it back as ``(le_ident, cnt)`` in file order."""
    register_views({name: read_table(spark, folder, name) for name in ("countries", "airports", "runways")})
    target = new_run_folder(spark, "report_sql_to_csv")
    sql_to_csv(spark, A.TOP_RUNWAY_IDENT_COUNTS_SQL, target)
    rows = read_csv_rows(spark, target, "le_ident string, cnt bigint")
    return rows.orderBy("pos").select("le_ident", "cnt")


def report_csv_sink_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the country surface report as one headed CSV file, twice to show the
    second write replaces the first, and read it back as text in file order."""
    report = A.country_runway_surfaces_query(spark, folder)
    target = new_run_folder(spark, "report_csv_sink")
    write_csv(report, target)
    write_csv(report, target)
    rows = read_csv_rows(spark, target, "name string, surface string")
    return rows.orderBy("pos").select("name", "surface")


def histogram_text_sink_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the histogram as ``<config>, <cnt>`` lines in report order in one headerless
    text file, twice, and read the file back as ``(pos, line)``.

    The file's line order is the report order, so no numbering is needed before
    writing; positions come from reading the file back. The small, ordered
    histogram is checkpointed once so the second write does not parse the log
    again.
    """
    hist = histogram(OD.wiring_records(wiring_lines(spark, folder)))
    lines = hist.select(count_line(F.col("config"), F.col("cnt")).alias("line")).checkpoint(eager=True)
    target = new_run_folder(spark, "histogram_text_sink")
    write_lines(lines, target)
    write_lines(lines, target)
    return read_lines_numbered(spark, target).select("pos", "line").orderBy("pos")
