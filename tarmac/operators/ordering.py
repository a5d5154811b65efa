"""Global row numbers without funnelling rows through one task.

A window ``row_number()`` with no partition moves every row into a single task.
Here the rows are range-partitioned by a global sort instead; each row's
position is the number of rows in earlier partitions plus its index within
its own partition. Only one count per partition travels to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above this bit.
_PARTITION_SHIFT = 1 << 33


def number_rows(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` with a 1-based ``pos_col`` giving each row's rank in ``order``.

    ``order`` should be a total order (end it with a unique key) for the
    numbering to be deterministic. The sorted, tagged rows are checkpointed to
    the session's shared checkpoint folder, which pins partition boundaries
    between the two passes and cuts the lineage, so a lost executor cannot
    renumber anything.
    """
    ordered = df.orderBy(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count, not the data.
    joined = tagged.join(F.broadcast(offsets), "_part")
    index = F.col("_row") - F.col("_part").cast("bigint") * F.lit(_PARTITION_SHIFT)
    numbered = joined.withColumn(pos_col, (F.col("_offset") + index + 1).cast("int"))
    # The checkpointed rows are range-partitioned in order and the broadcast join keeps that
    # layout, so sorting within partitions restores the global order without another shuffle.
    return numbered.drop("_part", "_row", "_offset").sortWithinPartitions(pos_col)
