"""Relational operators of the airport reports: joins, grouped counts, ranking, unions.

Design notes for large inputs:

* ``countries`` is a reference table of a few hundred rows. It is broadcast only
  after ``broadcast_if_small`` has checked its row count; above the bound the
  planner keeps a shuffle join.
* ``airports`` and ``runways`` grow with the data. Their join is a shuffle join
  on the airport id, which has no hot keys (an airport has a handful of
  runways). Only the needed columns are read.
* Group keys can be very skewed (one country holds a third of all airports).
  Every aggregation here is decomposable, so Spark combines partial results
  on each task before the shuffle, and a hot key costs one partial row per
  task. Exact distinct counts are planned as a two-level aggregation
  (first on ``(key, value)``, then on ``key``), which spreads a hot key over
  many tasks by its values.
* Top and bottom k use ``orderBy(...).limit(k)``, which Spark runs as a
  per-task top-k followed by a merge of k rows per task, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task, in rows and in bytes of text. Above either, a shuffle join runs.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows and ``max_bytes`` of values, else unchanged.

    The size is measured anew at every call, since files can change under the same name. That
    reads at most ``max_rows + 1`` rows, so it stays cheap however large the table turns out to be.
    """
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def airports_with_country(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(airport_id, airport_name, code, country_name)`` for airports whose code matches a country.

    Inner equi-join on ``iso_country = code``, exact text: NULL and unmatched codes drop.
    """
    c = countries.select(F.col("code"), F.col("name").alias("country_name"))
    a = airports.select(
        F.col("id").alias("airport_id"), F.col("name").alias("airport_name"), F.col("iso_country")
    )
    joined = a.join(broadcast_if_small(c), a["iso_country"] == c["code"], "inner")
    return joined.select("airport_id", "airport_name", "code", "country_name")


def runways_with_country(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(runway_id, airport_id, country_name, surface, le_ident)``, one row per runway row
    matching both ``airport_ref = airports.id`` and ``iso_country = code``.

    Airports are first narrowed to those with a country (a map-side join with the
    broadcast countries), then joined with runways on the airport id.
    """
    located = airports_with_country(countries, airports).select("airport_id", "country_name")
    r = runways.select(
        F.col("id").alias("runway_id"), F.col("airport_ref"), F.col("surface"), F.col("le_ident")
    )
    joined = r.join(located, r["airport_ref"] == located["airport_id"], "inner")
    return joined.select("runway_id", "airport_id", "country_name", "surface", "le_ident")


def distinct_counts(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """One row per distinct ``keys`` with the number of distinct non-NULL ``value``s."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(value)).alias(alias))


def value_counts(df: DataFrame, key: str, alias: str, non_null_only: bool = False) -> DataFrame:
    """One row per distinct ``key`` (NULL is a group) with its row count.

    With ``non_null_only`` the count covers only rows whose key is not NULL,
    which makes the NULL group's count 0 (SQL's ``COUNT(key)``).
    """
    counted = F.count(F.col(key)) if non_null_only else F.count(F.lit(1))
    return df.groupBy(key).agg(counted.alias(alias))


def _order(count: str, key: str, descending: bool) -> list[Column]:
    first = F.desc(count) if descending else F.asc(count)
    return [first, F.asc_nulls_first(key)]


def top_k(df: DataFrame, count: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``count``, ties by ``key`` ascending (NULL first), in that order."""
    return df.orderBy(*_order(count, key, True)).limit(k)


def bottom_k(df: DataFrame, count: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the lowest ``count``, ties by ``key`` ascending (NULL first), in that order."""
    return df.orderBy(*_order(count, key, False)).limit(k)


def extremes(df: DataFrame, count: str, key: str, k: int = 10, keep_overlap: bool = False) -> DataFrame:
    """Both ends of a ranking.

    ``keep_overlap=False``: the top ``k`` and bottom ``k`` united without repeats,
    ordered by ``count`` descending then ``key``. ``keep_overlap=True``: the top
    block (descending) followed by the bottom block (ascending), so a row in
    both appears twice.
    """
    top = top_k(df, count, key, k)
    bottom = bottom_k(df, count, key, k)
    if not keep_overlap:
        return top.unionByName(bottom).distinct().orderBy(*_order(count, key, True))
    blocks = top.withColumn("_block", F.lit(1)).unionByName(bottom.withColumn("_block", F.lit(2)))
    rank = F.when(F.col("_block") == 1, -F.col(count)).otherwise(F.col(count))
    return blocks.orderBy(F.col("_block"), rank, F.asc_nulls_first(key)).drop("_block")


def unmatched(df: DataFrame, key: str, reference: DataFrame, ref_key: str, small_reference: bool) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``reference.ref_key`` (a NULL key never matches).

    ``small_reference`` allows broadcasting the reference keys after a size
    check; otherwise both sides are shuffled on the key, which suits two
    large tables.
    """
    ref = reference.select(F.col(ref_key).alias("_ref"))
    if small_reference:
        ref = broadcast_if_small(ref)
    return df.join(ref, df[key] == ref["_ref"], "left_anti")


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)``: every row added, removed or changed between two versions of a table.

    Rows are matched by ``key``, which no version holds twice. ``changed_columns`` names the columns that
    differ, in table order; it is empty for added and removed rows, and unchanged rows are left out.
    NULL equals only NULL, and text is compared exactly. Both versions need the same columns.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"the versions differ in the columns {', '.join(sorted(set(old.columns) ^ set(new.columns)))}")
    values = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*values).alias("_old"))
    after = new.select(key, F.struct(*values).alias("_new"))
    both = before.join(after, key, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in values])
    )
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    compared = both.select(
        key, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns")
    )
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
