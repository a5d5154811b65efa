"""Find documents that contain benchmark items, also with their sentences in another order.

Each document is tiled with each item it shares word n-grams with: the longest run of words that
both have is marked in both, then the longest among the words left, and so on. An item counts as
contained when the tiles cover enough of it, in whatever order they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.matching import shared_grams, template_grams
from tarmac.llm.tables import quoted, read, saved

#: Shortest run of words that counts as a match, and the share of an item that must be covered.
TILE_WORDS, COVERED = 5, 0.5


def tiles(places: np.ndarray, others: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the places of shared n-grams: (place in the first text, in the second, words).

    N-grams that follow each other in both texts form one match. Of the matches left, the longest
    is marked first, and the earliest of equally long ones. One that runs into marked words is
    cut there and waits its turn again with what remains.
    """
    order = np.lexsort((places, places - others))
    a, b = places[order], others[order]
    start = np.flatnonzero(np.r_[True, (np.diff(a) != 1) | (np.diff(b) != 1)])
    size = np.diff(np.r_[start, len(a)]) + length - 1
    queue = [(-n, i, j) for n, i, j in zip(size.tolist(), a[start].tolist(), b[start].tolist())]
    heapify(queue)
    first, second, found = set(), set(), []
    while queue:
        n, i, j = heappop(queue)
        n = -n
        free, cut = 0, False
        for k in range(n + 1):
            if k == n or i + k in first or j + k in second:
                if k < n or cut:
                    cut = True
                    if free >= length:
                        heappush(queue, (-free, i + k - free, j + k - free))
                free = 0
            else:
                free += 1
        if not cut:
            found.append((i, j, n))
            first.update(range(i, i + n))
            second.update(range(j, j + n))
    return found


def _tiled(length: int):
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, count = [], []
            for hits in batch.column("hits"):
                pairs = hits.values
                found = tiles(pairs.field("at").to_numpy().astype(np.int64), pairs.field("place").to_numpy().astype(np.int64), length)
                covered.append(sum(n for _, _, n in found))
                count.append(len(found))
            yield pa.record_batch({"id": batch.column("id"), "template": batch.column("template"), "size": batch.column("size"), "n_covered": pa.array(covered, pa.int32()), "n_tiles": pa.array(count, pa.int32())})

    return tile


def seeds(grams: DataFrame, found: DataFrame, length: int, share: float) -> DataFrame:
    """(gram, template): the n-grams of each item of which a document that contains the item has at least one.

    Phrases such as "which of the following is" stand in thousands of items and millions of
    documents. An item's most frequent n-grams, by `found` (gram, count), are left out as long as
    they can't cover `share` of the item's words by themselves.
    """
    often = Window.partitionBy("template").orderBy(F.desc("count"), "place")
    ranked = grams.join(found, "gram").withColumn("rank", F.row_number().over(often))
    # A word is covered once the first n-gram over it is in; the last one needed may not be left out.
    words = ranked.select("template", "size", "rank", F.explode(F.sequence("place", F.col("place") + length - 1)).alias("word"))
    first = words.groupBy("template", "size", "word").agg(F.min("rank").alias("rank")).groupBy("template", "size").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    least = first.select("template", F.get("ranks", F.greatest(F.ceil(F.col("size") * share - 1e-9), F.lit(1)).cast("int") - 1).alias("least"))
    return ranked.join(least, "template").where("rank >= least").select("gram", "template").distinct()


def contained_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", length: int = TILE_WORDS, share: float = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the document's id, the item's id, `n_words` of the item, how many of them the tiles
    cover, the number of tiles and the covered share, one row for each pair with at least `share`.
    Words are runs of letters, digits and characters beyond ASCII; case is ignored. In scripts
    without blanks between words, such as Chinese or Thai, every character is a word.

    An item of fewer than `length` words must stand in the document as a whole. Null and empty texts
    on either side match nothing. Items with equal texts are all reported, and repeated documents
    each get their rows. An empty table on either side gives an empty result.
    """
    named = items.select(quoted(item).alias("item"), quoted(item_text).alias("text")).where("text is not null")
    texts = named.select("text").distinct().select(F.xxhash64("text").alias("template"), "text")
    grams = saved(template_grams(texts, length, characters=True), "item-grams")
    hits = shared_grams(docs, id, text, grams, length, characters=True).select("key", "id", F.explode("hits").alias("hit")).select("key", "id", "hit.gram", "hit.at")
    met = hits.join(seeds(grams, hits.groupBy("gram").count(), length, share), "gram").select("key", "template").distinct()
    pairs = met.join(grams, "template").join(hits, ["key", "gram"]).groupBy("key", "id", "template", "size").agg(F.collect_list(F.struct("at", "place")).alias("hits"))
    schema = T.StructType([pairs.schema["id"], pairs.schema["template"]]).add("size", "integer").add("n_covered", "integer").add("n_tiles", "integer")
    covered = F.col("n_covered") / F.col("size")
    found = pairs.drop("key").mapInArrow(_tiled(length), schema).where(covered >= share)

    whole = {n: template_grams(texts, n, characters=True).where(F.col("size") == n) for n in range(1, length)}
    sizes = reduce(DataFrame.union, whole.values()).select("size").distinct().collect() if whole else []  # fewer than `length` rows
    for n in sorted(row.size for row in sizes):
        hits = shared_grams(docs, id, text, whole[n], n, characters=True)
        hits = hits.select("id", F.explode(F.array_distinct("hits.gram")).alias("gram"))
        found = found.union(hits.join(whole[n], "gram").select("id", "template", "size", F.col("size").alias("n_covered"), F.lit(1).alias("n_tiles")))

    found = found.join(named.select("item", F.xxhash64("text").alias("template")).distinct(), "template")
    return found.select(F.col("id").alias(id), F.col("item").alias(item), F.col("size").alias("n_words"), "n_covered", "n_tiles", covered.alias("coverage"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
