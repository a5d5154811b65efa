"""Small helpers shared by the corpus operators: reading, saving and reshaping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.scratch import new_run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the cluster's shared folder and read back.

    Later steps read only the columns they need, and losing an executor loses nothing of it.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def quoted(name: str) -> F.Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, *without: str) -> F.Column:
    """All columns of `df` but some as one struct, so that no helper column can clash with them."""
    return F.struct(*[quoted(c) for c in df.columns if c not in without])


def with_results(df: DataFrame, columns: list[str], results: dict[str, F.Column], row: str = "row") -> DataFrame:
    """Unpack `row` to `columns` in their order; a result takes the place of a column of its name, others follow."""
    fields = set(df.schema[row].dataType.names)
    kept = [results[c].alias(c) if c in results else F.col(row).getField(c).alias(c) for c in columns if c in results or c in fields]
    return df.select(*kept, *[v.alias(k) for k, v in results.items() if k not in columns])
