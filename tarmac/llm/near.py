"""Near-duplicate documents: a set-similarity join on word n-grams.

Documents with equal n-gram sets are one node. Two nodes can only be similar enough if they share
one of the first n-grams of their sets, when all sets are put in the same order; with rare
n-grams first, few do. N-grams that a sketch of the whole corpus has seen once can't be shared
and are never sent anywhere. A pair that meets must pass bounds on its size, on what is left
behind the place where it met, and on how the sets spread over hash ranges; only then are the two
sets compared, once.

A group of thousands of copies would still give millions of pairs, so links are sought in two
steps. First, all that share an n-gram are compared with one of them, the one with the fewest
rare n-grams. Then only pairs that are not yet connected are left. No link that connects
anything is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import sketch
from tarmac.llm.graph import components
from tarmac.llm.tables import quoted, read, saved
from tarmac.llm.words import Words, inside_text, mix, runs, text_slices

#: Cells of the n-gram sketch; 32 MB.
SKETCH_WIDTH = 1 << 27
#: Hash ranges over which a set's n-grams are counted for the last filter.
PARTS = 16
#: N-grams before a shared one that tell whether its pair has met already.
LOOK_BACK = 4


def _grams(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams and the text each belongs to; a shorter text is one n-gram."""
    words = Words(data, offsets, fold=True)
    hashes, count = words.hashes(), words.counts
    ok = inside_text(words.first, len(words), length)
    grams, text = runs(hashes, length)[ok], words.texts()[: len(ok)][ok]
    short = np.flatnonzero((count > 0) & (count < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(length - 1):
            has = count[short] > i
            whole[has] = mix(whole[has] * np.uint64(3) + hashes[words.first[short[has]] + i] + np.uint64(i + 1))
        grams, text = np.concatenate([grams, whole]), np.concatenate([text, short])
    return grams, text


def _sets(batches: Iterator[pa.RecordBatch], length: int, percent: int, counts) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            grams, text = _grams(data, offsets, length)
            order = np.lexsort((grams, text))
            grams, text = grams[order], text[order]
            new = np.r_[True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])] if len(grams) else np.zeros(0, bool)
            grams, text = grams[new], text[new]
            n = np.bincount(text, minlength=end - row)
            first = np.r_[0, np.cumsum(n)]
            total = np.r_[np.uint64(0), np.cumsum(grams)], np.r_[np.uint64(0), np.cumsum(mix(grams))]
            node = np.stack([t[first[1:]] - t[first[:-1]] for t in total], 1)
            # The n-grams a text may have to share, rarest first, without those seen once.
            level = counts.value.level(grams)
            order = np.lexsort((grams, level, text))
            place = np.arange(len(grams)) - first[text]
            need = -(-percent * n // 100)
            probe = (place < (n - need + 1)[text]) & (level[order] > sketch.ONCE)
            owner, gram, at = text[probe], grams[order][probe], place[probe]
            cut = np.searchsorted(owner, np.arange(end - row + 1))
            shared = np.diff(cut) > 0
            spread = np.bincount(text * PARTS + (grams >> np.uint64(60)).astype(np.int64) % PARTS, minlength=(end - row) * PARTS).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch.column("id").slice(row, end - row),
                    "n": pa.array(n.astype(np.int64)),
                    "node": pa.array([x.tobytes() if k else None for x, k in zip(node, n)], pa.binary()),
                    "grams": pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.array(gram.view(np.int64))),
                    "places": pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.array(at.astype(np.int32))),
                    "spread": pa.ListArray.from_arrays(pa.array(np.arange(0, (end - row + 1) * PARTS, PARTS, np.int32)), pa.array(spread)),
                    "content": pa.array([grams[a:b].tobytes() if k else None for a, b, k in zip(first[:-1], first[1:], shared)], pa.binary()),
                }
            )


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(batch.column("content_a"), batch.column("content_b"))
        sizes = [len(np.intersect1d(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), assume_unique=True)) for pair in both]
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "n": batch.column("n"), "same": pa.array(sizes, pa.int64())})


def _possible(percent: int) -> F.Column:
    """Whether two nodes x and y that met at an n-gram can still be similar enough, by their sizes and what is behind that place."""
    behind = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    size = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    return size & (behind * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar enough."""
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    ends = [pairs.join(sets.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", "spread", "content")]), end) for end in "ab"]
    full = ends[0].join(ends[1], ["a", "b"]).withColumn("n", F.col("n_a") + F.col("n_b"))
    apart = F.aggregate(F.zip_with("spread_a", "spread_b", lambda p, q: F.abs(p - q)), F.lit(0), lambda total, d: total + d)
    near = full.where((F.col("n") - apart) * (100 + percent) >= F.col("n") * 2 * percent)
    compared = near.select("a", "b", "n", "content_a", "content_b").mapInArrow(_overlaps, "a long, b long, n long, same long")
    return saved(compared.where(F.col("same") * 100 >= (F.col("n") - F.col("same")) * percent).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """Each document's id, the size of its set of word n-grams and the group it belongs to.

    Two documents are linked when their sets have at least `percent` of their union in common; a
    group is what links connect, named by its smallest id. Words stand between ASCII white space
    and ignore the case of A-Z. A text of fewer than `length` words is one n-gram. A null, empty or
    blank text has none and is a group of its own, like one with a null id. Equal texts share a
    group. An empty table gives an empty table.
    """
    texts = docs.select(quoted(id).alias("id"), quoted(text).alias("text"))

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(batch.column("text")):
            yield _grams(data, offsets, length)[0]

    counts = docs.sparkSession.sparkContext.broadcast(sketch.count_keys(texts.select("text"), keys, SKETCH_WIDTH, 1))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n long, node binary, grams array<long>, places array<int>, spread array<int>, content binary"
    sets = texts.mapInArrow(lambda batches: _sets(batches, length, percent, counts), schema).withColumnRenamed("node", "set")

    # Rows get short keys, drawn once, when the table is written. One row stands for all with an equal
    # set, so whole sets stay where they were written until a pair needs them.
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    counts.destroy()  # the written sets don't need the sketch again
    counts = None
    nodes = saved(sets.where("content is not null").groupBy("set").agg(F.min("node").alias("node")), "nodes")
    met = sets.select("node", "n", "grams", "places").join(nodes, "node", "left_semi").select("node", "n", F.explode(F.arrays_zip("grams", "places")).alias("at")).select("node", "n", F.col("at.grams").alias("gram"), F.col("at.places").alias("place"))
    groups = met.groupBy("gram").agg(F.count("*").alias("size"), F.min(F.struct("place", "n", "node")).alias("hub")).where("size > 1")
    met = saved(met.join(groups.select("gram", F.col("hub.node").alias("hub")), "gram"), "met")

    pairs = met.alias("x").join(met.where("node = hub").alias("y"), "gram").where((F.col("x.node") != F.col("y.node")) & _possible(percent))
    links = _linked(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent)
    roots = components(links)

    # What is left: pairs that share an n-gram and aren't connected yet, other than those with a hub.
    group = F.coalesce("root", "node")
    met = met.join(roots, "node", "left").withColumn("group", group).drop("root")
    mixed = met.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.when(F.col("node") == F.col("hub"), F.col("group"))).alias("main")).where("low <> high")
    # A pair that shares several n-grams is taken at one of them: not where both have a common n-gram just before.
    before = F.collect_list("gram").over(Window.partitionBy("node").orderBy("place").rowsBetween(-LOOK_BACK, -1))
    met = saved(met.join(mixed.select("gram", "main"), "gram").withColumn("before", before), "met")
    split = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))) & (F.col("y.node") != F.col("y.hub")) & ~F.arrays_overlap("x.before", "y.before")
    pairs = met.where("group <> main").alias("x").join(met.alias("y"), "gram").where(split & _possible(percent))
    more = _linked(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), sets, percent)
    if not more.isEmpty():
        roots = components(links.union(more))

    named = nodes.join(roots, "node").select("set", "root")
    members = sets.where("set is not null").groupBy("set").agg(F.min("id").alias("low")).join(named, "set", "left")
    members = members.withColumn("group", F.coalesce(F.col("root").cast("string").cast("binary"), "set"))
    named = members.join(members.groupBy("group").agg(F.min("low").alias("component_id")), "group").select("set", "component_id")
    return sets.select("id", "n", "set").join(named, "set", "left").select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("id").isNotNull(), F.col("component_id")), "id").alias("component_id"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its number of five-word shingles and its group at a similarity of 0.8."""
    return near_duplicates(read(spark, folder, "documents"))
