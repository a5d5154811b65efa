"""Remove lines that many documents repeat: navigation, notices, signatures.

What is known of the lines is kept in sorted runs: for each line's key the number of documents
that hold it and the one that may keep it. Documents come in batches, largest ids first, so a key
that enough documents of earlier batches hold is settled: later ones can't change its keeper. Each
batch is anti-joined with the settled keys of the runs, and only what is left becomes a run of its
own. When a level holds `FAN_IN` runs, they are merged into one on the next level, so that a key
lies in few runs and is rewritten a number of times that grows with the logarithm of the batches.

Runs are written in buckets sorted by key, which Spark joins and merges without moving their rows.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import ascii_lower, let, trimmed
from tarmac.llm.tables import packed, quoted, read, saved, with_results
from tarmac.sources.scratch import new_run_folder

BATCHES, FAN_IN = 4, 2
#: Shorter lines stay, and so do lines of fewer documents.
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3

_KEY = ["key", "key2"]

#: The runs of each level, lowest first.
Levels = list[list[DataFrame]]


def _run(keys: DataFrame) -> DataFrame:
    """`keys` written in buckets and read back; the table's name lasts only for that."""
    spark = keys.sparkSession
    folder = new_run_folder(spark, "run")
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys.write.format("parquet").bucketBy(buckets, *_KEY).sortBy(*_KEY).option("path", folder).saveAsTable(name)
    run = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and `run` knows them
    return run


def merged(runs: list[DataFrame]) -> DataFrame:
    """Several runs as one row for each key.

    Joined, not united: Spark 4.1 takes a union of bucketed tables for one with equal keys together, which it isn't.
    """

    def both(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(right.withColumnsRenamed({"documents": "more", "keeper": "other"}), _KEY, "full_outer")
        count = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
        return joined.select(*_KEY, count.alias("documents"), F.greatest("keeper", "other").alias("keeper"))

    return reduce(both, runs)


def with_batch(levels: Levels, lines: DataFrame, documents: int = LEAST_DOCUMENTS) -> Levels:
    """The runs after adding a batch of lines (id, key, key2), whose ids must be smaller than all before.

    Counts stop growing once `documents` documents hold a key; up to there they are exact.
    """
    own = lines.select("id", *_KEY).distinct().groupBy(*_KEY).agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    for run in (run for level in levels for run in level):
        own = own.join(run.where(F.col("documents") >= documents), _KEY, "left_anti")
    carried, after = _run(own), []
    for level in levels:
        if carried is None or len(level) + 1 < FAN_IN:
            after.append(level + ([carried] if carried is not None else []))
            carried = None
        else:
            after.append([])
            carried = _run(merged([*level, carried]))
    return after if carried is None else [*after, [carried]]


def _batch(docs: DataFrame, id: str, batches: int) -> Column:
    """The number of a document's batch by its `id`, from 0 for the largest; nulls are in the last one."""
    parts = docs.select(quoted(id).alias("id")).where("id is not null").repartitionByRange(batches, F.desc("id"))
    lows = [r.low for r in parts.groupBy(F.spark_partition_id().alias("part")).agg(F.min("id").alias("low")).orderBy("part").collect()]
    borders = [lows[i - 1] for i in sorted({len(lows) * b // batches for b in range(1, batches)} - {0})]
    below = [(F.col("id") < F.lit(border)).cast("int") for border in borders]
    return F.coalesce(reduce(Column.__add__, below, F.lit(0)), F.lit(len(borders)))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", chars: int = LEAST_CHARS, documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove lines that at least `documents` documents hold, except from the one with the largest id.

    Lines are equal when they are but for ASCII white space at their ends and the case of A-Z; those
    with fewer than `chars` characters left stay. Adds `n_lines` (before) and `n_dropped`.

    A null or empty text is one empty line and becomes an empty text. A line repeated within one
    document counts once and shares one fate. Rows with equal ids count as one document; null ids
    do too, and keep a line only if no other document holds it. An empty table gives an empty
    table. Columns named like a result are replaced.
    """
    whole = F.coalesce(quoted(text), F.lit(""))
    row_key = F.xxhash64(quoted(id), whole)
    texts = docs.select(row_key.alias("doc"), quoted(id).alias("id"), F.posexplode(F.split(ascii_lower(whole), "\n")).alias("place", "line"))
    keyed = texts.withColumn("line", trimmed(F.col("line"))).where(F.length("line") >= chars)
    lines = keyed.select("doc", "id", "place", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))
    folder = new_run_folder(docs.sparkSession, "lines")
    lines.withColumn("batch", _batch(docs, id, batches)).write.partitionBy("batch").parquet(folder)
    lines = docs.sparkSession.read.schema(lines.schema.add("batch", "integer")).parquet(folder)
    levels: Levels = []
    for batch in range(batches):
        levels = with_batch(levels, lines.where(F.col("batch") == batch), documents)

    runs = [run for level in levels for run in level]
    common = saved(merged(runs).where(F.col("documents") >= documents).select(*_KEY, "keeper"), "common")
    gone = lines.join(common, _KEY).where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("doc").agg(F.collect_set("place").alias("places"))
    # One byte per line up to the last one to go: 1 drops it.
    gap = lambda places: lambda p, i: F.repeat(F.lit("0"), p - F.when(i == 0, -1).otherwise(F.get(places, i - 1)) - 1)
    mask = let(F.sort_array("places"), lambda places: F.concat(F.array_join(F.transform(places, gap(places)), "1"), F.lit("1")))
    marked = gone.select("doc", F.size("places").alias("n_dropped"), mask.cast("binary").alias("mask"))

    rows = docs.select(row_key.alias("doc"), packed(docs, text).alias("row"), whole.alias("text")).join(marked, "doc", "left")
    stays = lambda line, i: F.coalesce(F.substr("mask", i + 1, F.lit(1)) != F.lit(b"1"), F.lit(True))
    kept = F.when(F.col("mask").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    counts = {"n_lines": F.size(F.split("text", "\n")).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")}
    return with_results(rows, docs.columns, {text: kept, **counts})


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines, how many of them others repeat, and a digest of the rest."""
    kept = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
