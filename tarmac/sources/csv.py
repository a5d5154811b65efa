"""CSV sources and sinks for the airport tables and reports.

Reading keeps the airport export's conventions: a header line, ``"`` quoting,
leading blanks of unquoted values dropped and empty fields read as NULL. Types are
inferred only when no schema is given; production jobs pass the schema from
``tarmac.sources.tables`` so no inference pass runs and identifiers such as
``09`` stay text.

Writing publishes a report as one headed CSV file per folder, replacing what
was there, without the ``_SUCCESS`` marker.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of the export reader: header line, double-quote quoting with quotes
# doubled inside quoted fields, leading blanks of unquoted values dropped, and
# an error for a file whose header differs from the first one's.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "enforceSchema": "false",
}

# Hadoop committer flag that suppresses the _SUCCESS marker file.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read headed CSV files as a DataFrame.

    With ``schema`` each of its columns is taken from the header's column of that
    name, wherever it stands, and other columns are ignored; no inference pass
    runs. A missing column is an error, and a value that doesn't read as its
    column's type becomes NULL. Files read together must have the same header: others stop the read
    with an error rather than being taken by position; ``merge_csv`` reads such folders.
    Without ``schema``, types are inferred from the data like the original
    export reader did. Extra ``options`` override the defaults in
    ``READ_OPTIONS``; pass ``multiLine=True`` for values with line breaks.
    """
    opts = dict(READ_OPTIONS)
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    rows = reader.csv(path)
    missing = [name for name in wanted.names if name not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}; its header has {', '.join(rows.columns)}")
    typed = [column(f.name).try_cast(f.dataType).alias(f.name) for f in wanted.fields]
    return rows.select(*typed)


def merge_csv(spark: SparkSession, folder: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """Read all headed CSV files of a folder as one table, each by its own header.

    Columns may stand in another order in each file, and a file may have others besides. The files
    are grouped by header and each group is read by ``read_csv``, so a file that lacks a needed column
    is an error. Only the files' paths and first records are looked at before.
    """
    paths = [row.path for row in spark.read.format("binaryFile").load(folder).select("path").collect()]
    if not paths:
        raise ValueError(f"{folder} holds no files")
    opts = READ_OPTIONS | {k: str(v) for k, v in options.items()}
    with ThreadPoolExecutor(8) as pool:
        headers = pool.map(lambda path: tuple(spark.read.options(**opts).csv(path).columns), paths)
        same: dict[tuple[str, ...], list[str]] = {}
        for path, header in zip(paths, headers):
            same.setdefault(header, []).append(path)
    return reduce(DataFrame.unionAll, [read_csv(spark, group, schema, **options) for group in same.values()])


def in_one_partition(df: DataFrame) -> DataFrame:
    """All rows in one partition, in the order that ``df`` has them.

    The finished rows are shuffled there, so the work before stays parallel. Merging partitions
    without a shuffle would do it all in one task, and take those on near hosts first.
    """
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    return placed.repartition(1).sortWithinPartitions("_place").drop("_place")


def write_csv(
    df: DataFrame,
    folder: str,
    single_file: bool = True,
    null_value: str | None = None,
) -> None:
    """Replace ``folder`` with ``df`` as headed CSV, without a success marker.

    Quotes inside values are doubled (RFC 4180), so ``read_csv`` and other
    standard readers get the values back; leading and trailing blanks are
    trimmed.

    ``single_file`` writes exactly one data file, keeping row order; it funnels
    the rows through one task, so it is meant for reports, whose size is
    bounded by their group keys. Pass ``single_file=False`` for large outputs.
    ``null_value`` is the text written for NULL; the default writes an empty
    field, and ``'""'`` keeps a NULL in a one-column report from becoming an
    empty line that readers skip.
    """
    out = in_one_partition(df) if single_file else df
    writer = out.write.mode("overwrite").options(header="true", quote='"', escape='"', **NO_SUCCESS_MARKER)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(folder)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Name each DataFrame as a temporary view, replacing an earlier view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_to_csv(spark: SparkSession, query: str, folder: str, **write_options) -> None:
    """Run a SQL statement over the registered views and publish it with ``write_csv``."""
    write_csv(spark.sql(query), folder, **write_options)


def number_file_lines(df: DataFrame) -> DataFrame:
    """``df`` read from files, with ``_file`` and ``pos``, the 1-based row number within each file.

    Each file split is read front to back by one task, so within a split the
    monotonically increasing id follows file order. Rows before a split are
    the rows of the same file's earlier splits; their counts form a table with
    one row per split, which the planner joins back (broadcasting it once its
    measured size is known to be small).
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(blocks, ["_file", "_block"])
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("pos")
    return joined.select("_file", pos, *df.columns)


def read_csv_rows(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read a published CSV report back with ``pos``, its 1-based data row number.

    Fields are read with ``schema`` (names need not match the header); an empty
    field reads as NULL. Meant for checking a single-file report.
    """
    df = spark.read.options(header="true", quote='"', escape='"').schema(schema).csv(folder)
    return number_file_lines(df).drop("_file")

