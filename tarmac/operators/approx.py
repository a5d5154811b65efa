"""Bounded-memory sketches for tables too large for exact distinct counts or full histograms.

Both sketches are Spark aggregate functions with a mergeable buffer: each task
builds a partial sketch per group, only sketches are shuffled, and memory per
group stays bounded however many rows or distinct values a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.scratch import materialized

# Theta sketch size, as log2 of nominal entries. The sketch counts exactly up to
# 2**14 distinct values; above that its relative standard error is about
# 1/sqrt(2**14), under 1%.
THETA_LG_NOM_ENTRIES = 14

# Items tracked by the frequent-items sketch. Its count error stays below
# 3.5 / (next power of two of this value) of all rows, about 0.02%.
TOP_ITEMS_TRACKED = 10_000

# Hash ranges from which values are taken when the sketch names too few.
FILL_RANGES = 64


def distinct_estimate(col: Column, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group, as a bigint.

    The sketch skips empty strings, so every value is sketched as its text
    behind a fixed prefix: distinct values stay distinct and ``''`` counts.
    """
    tagged = F.concat(F.lit("~"), col.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(tagged, lg_nom_entries)).cast("bigint")


def frequent_items(df: DataFrame, key: str, k: int, alias: str, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """``(key, alias)``: the ``k`` most frequent values of ``key`` (NULL is a value) with estimated
    row counts, most frequent first, from a frequent-items sketch.

    The sketch leaves out values that it can't tell from the rest, which on flat data may be all.
    Their counts are all within its error, so any of them completes the ``k`` rows, with an
    estimate of one row.
    """
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(tracked)).alias("_top")
    items = df.select(sketch).select(F.inline("_top"))
    found = materialized(items.select(F.col("item").alias(key), F.col("count").cast("bigint").alias(alias)))
    if found.count() >= k:  # nothing to complete, so no second pass
        return found.orderBy(F.desc(alias), F.asc_nulls_first(key)).limit(k)
    # One value from each of many hash ranges: k or more of them, or all there are if few.
    ranges = F.pmod(F.xxhash64(key), F.lit(max(FILL_RANGES, 8 * k)))
    others = df.where(F.col(key).isNotNull()).groupBy(ranges.alias("_range")).agg(F.min(key).alias(key))
    others = others.join(F.broadcast(found.select(key)), key, "left_anti")
    ranked = found.unionByName(others.select(key, F.lit(1).cast("bigint").alias(alias)).limit(k))
    return ranked.orderBy(F.desc(alias), F.asc_nulls_first(key)).limit(k)
