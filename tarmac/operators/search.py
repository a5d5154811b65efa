"""Ranked text search for many searches at once, by joins on an inverted index.

Most matches of a search share only everyday words with it ("small", "airport"), which a third of all
texts may hold. Joining searches and texts on such words would compare nearly everything with
everything. So the index joins on rare words alone. Everyday words are settled once for each
combination of them that occurs: there are few, and of texts with the same combination only the
first ``k`` can be among the best ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.relational import broadcast_if_small
from tarmac.sources.scratch import written

# A word that more texts hold than this is an everyday word.
RARE_TEXTS = 1000

# Weights are whole numbers of this fraction while they are added up, so their order doesn't matter.
_UNIT = 10**12


def words(text: Column) -> Column:
    """The distinct words of a text in lower case: what stands between blanks and commas."""
    return F.array_distinct(F.filter(F.split(F.lower(text), "[ ,]+"), lambda word: word != ""))


def _score(units: Column) -> Column:
    return F.round(units / _UNIT, 6)


def _best(rows: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``. Each task drops the rest before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def best_matches(texts: DataFrame, searches: DataFrame, k: int = 10, rare_texts: int = RARE_TEXTS) -> DataFrame:
    """``(search, rank, id, score)``: the ``k`` best matching texts of each search, or all if fewer match.

    ``texts`` holds ``(id, text)`` with distinct ids, ``searches`` texts in ``search``. A score adds up
    ``ln(texts / texts with the word)`` over the words that both share, rounded to 6 decimals. Equal
    scores rank by ``id``. Texts without a shared word don't match; a NULL text or search has no words.
    ``rare_texts`` decides which words count as rare. It changes the work, not the result.
    """
    found = written(texts.select("id", F.explode(words(F.col("text"))).alias("word")), "text-words")
    asked = written(searches.select("search").distinct().select("search", F.explode(words(F.col("search"))).alias("word")), "search-words")
    weight = F.round(F.log(F.lit(texts.count()) / F.col("n")) * _UNIT).cast("long")
    weights = written(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", "n", weight.alias("weight")), "word-weights")
    everyday = broadcast_if_small(weights.where(F.col("n") > rare_texts).select("word", "weight"))
    rare = weights.where(F.col("n") <= rare_texts).select("word", "weight")

    def with_everyday(rows: DataFrame, key: str, name: str) -> DataFrame:
        """Each text's everyday words with their weights, as one value."""
        return rows.join(everyday, "word").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias(name))

    texts_everyday = written(with_everyday(found, "id", "held"), "texts-everyday")
    searches_everyday = written(with_everyday(asked, "search", "wanted"), "searches-everyday")

    # Texts that share a rare word with the search, with the weight of all shared words.
    rare_asked = asked.join(rare, "word")
    shared = found.join(rare_asked, "word").groupBy("search", "id").agg(F.sum("weight").alias("units"))
    both = F.array_intersect(F.coalesce("held", F.array().cast(texts_everyday.schema["held"].dataType)), F.coalesce("wanted", F.array().cast(texts_everyday.schema["held"].dataType)))
    more = F.aggregate(both, F.lit(0).cast("long"), lambda total, word: total + word["weight"])
    by_rare = shared.join(texts_everyday, "id", "left").join(searches_everyday, "search", "left").select("search", "id", _score(F.col("units") + more).alias("score"))

    # The best texts by everyday words alone, for each combination of them.
    first_ids = _best(texts_everyday, "held", [F.col("id")], k).select("held", "id")
    holders = first_ids.groupBy("held").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    wanted = searches_everyday.select("wanted").distinct()
    pairs = wanted.select("wanted", F.explode("wanted").alias("shared")).join(holders.select("held", F.explode("held").alias("shared"), "ids"), "shared")
    scored = pairs.groupBy("wanted", "held", "ids").agg(_score(F.sum("shared.weight")).alias("score"))
    ranked = _best(scored, "wanted", [F.desc("score"), F.col("ids")[0]], k).select("wanted", "score", F.explode("ids").alias("id"))
    by_everyday = searches_everyday.join(_best(ranked, "wanted", [F.desc("score"), F.col("id")], k).drop("rank"), "wanted").select("search", "id", "score")

    # A text found both ways has its whole score from the rare words.
    matches = by_rare.union(by_everyday).groupBy("search", "id").agg(F.max("score").alias("score"))
    return _best(matches, "search", [F.desc("score"), F.col("id")], k).select("search", "rank", "id", "score")
