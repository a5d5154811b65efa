"""A history table of a directory that arrives as whole exports, one after another.

Each row holds while exports repeat it: `valid_from` is the number of the first export with it and
`valid_to` that of the first one without it, NULL while it still holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_export(history: DataFrame | None, export: DataFrame, number: int, key: str = "id") -> DataFrame:
    """The history after one more export. Write the result to a new place, never over the history it reads.

    Exports are numbered upwards and must hold each key once. Merging the newest export again
    changes nothing; an older one raises an error. NULL equals only NULL, and text is compared
    exactly. Rows whose period has ended are passed on without a join.
    """
    values = [c for c in export.columns if c != key]
    fresh = export.withColumns({"valid_from": F.lit(number), "valid_to": F.lit(None).cast("int")})
    if history is None:
        return fresh
    newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and newest > number:
        raise ValueError(f"export {number} is older than export {newest}, which the history already holds")

    ended = history.where("valid_to is not null")
    old = history.where("valid_to is null").select(key, F.struct(*values, "valid_from").alias("old"))
    both = old.join(export.select(key, F.struct(*values).alias("new")), key, "full_outer")
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for c in values:
        same = same & F.col("old")[c].eqNullSafe(F.col("new")[c])
    row = lambda side, start, end: F.struct(*[F.col(side)[c].alias(c) for c in values], start.alias("valid_from"), end.cast("int").alias("valid_to"))
    began = F.col("old")["valid_from"]
    kept = F.when(F.col("old").isNotNull(), row("old", began, F.when(~same, F.lit(number))))
    added = F.when(F.col("new").isNotNull() & ~same, row("new", F.lit(number), F.lit(None)))
    current = both.select(key, F.explode(F.array_compact(F.array(kept, added))).alias("row")).select(key, "row.*")
    return ended.unionByName(current).select(fresh.columns)


def as_of(history: DataFrame, number: int) -> DataFrame:
    """The directory as export `number` had it."""
    return history.where((F.col("valid_from") <= number) & (F.col("valid_to").isNull() | (F.col("valid_to") > number))).drop("valid_from", "valid_to")
