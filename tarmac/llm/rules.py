"""Quality rules on text, applied as a cascade that stops at a document's first failure.

Rules differ in what they cost and in how much they reject. Both are measured on a sample, less
the time that a job takes without any rule, and the rules are put in the order of rejections per
second, so that most bad documents fail early and cheaply. The order changes the work and never the verdict.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

import time
from functools import reduce
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import BLANK, let, trimmed
from tarmac.llm.tables import packed, quoted, read, saved

#: Share of the documents on which costs and rejections are measured.
SAMPLE = 0.01
#: Each of them is judged this many times in a job, and each job is run this often.
REPEATS, RUNS = 20, 3

#: What each rule rejects, over a text's measures and `text` itself.
RULES = {
    "mostly capitals": "regexp_count(text, '[A-Z]') > 0.5 * word_chars",
    "symbols for words": "n_symbols > 0.2 * n_words",
    "shouting": "regexp_count(text, '!!') > 0.2 * n_words",
    "repeated lines": "n_dup_lines > 5 and n_dup_lines > 0.5 * n_lines",
    "unlikely word length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "one long string": "text rlike '[^\\\\x20\\\\x09-\\\\x0D]{1000}'",
}


#: Bits that hold a window's place where it is sorted in one number with its hash.
PLACE_BITS = 24


def _repeat_words(words: Column) -> Column:
    """Words in 3-word windows that occur more than once among `words`.

    Windows are sorted as single numbers, the upper bits of the hash with the window's place below,
    which Spark does several times faster than with pairs. Pairs of whole hashes and places are
    sorted only where a text has too many places for that, or different windows share the upper bits.
    """
    bits = PLACE_BITS
    at = lambda x: x.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    upper = lambda x: F.shiftright(x, bits)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    window = lambda h: lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
    windows = let(hashes, lambda h: F.slice(F.transform(h, window(h)), 1, F.greatest(F.size(h) - 2, F.lit(0))))
    beside = lambda s, key: F.filter(s, lambda x, k: (key(x) == key(F.get(s, k - 1))) | (key(x) == key(F.get(s, k + 1))))

    pair = lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
    repeated = lambda pairs: let(F.sort_array(pairs), lambda s: F.transform(beside(s, lambda x: x["hash"]), lambda x: x["at"]))
    placed = lambda w: F.sort_array(F.transform(w, lambda x, i: F.shiftleft(upper(x), bits).bitwiseOR(i.cast("long"))))
    differs = lambda w, s: lambda x, k: (upper(x) == upper(F.get(s, k + 1))) & (F.get(w, at(x)) != F.get(w, at(F.get(s, k + 1))))
    sure = lambda w, s: F.when(F.size(F.filter(s, differs(w, s))) == 0, F.transform(s, at)).otherwise(repeated(F.transform(s, lambda x: pair(F.get(w, at(x)), at(x)))))
    short = lambda w: let(let(placed(w), lambda s: beside(s, upper)), lambda s: sure(w, s))
    places = let(windows, lambda w: F.sort_array(F.when(F.size(w) <= 1 << bits, short(w)).otherwise(repeated(F.transform(w, pair)))))
    fresh = lambda p: lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))
    return let(places, lambda p: F.aggregate(F.transform(p, fresh(p)), F.lit(0), lambda total, n: total + n))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, text) of every document with the measures that the rules use."""
    whole = F.coalesce(quoted(text), F.lit(""))
    bare = trimmed(whole)
    split = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{BLANK}+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = let(split, lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    repeats = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = docs.select(packed(docs).alias("row"), whole.alias("text"), counts.alias("words"))
    found = found.withColumns({"lines": repeats, "blanks": F.regexp_count("text", F.lit(BLANK)), "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]"))})
    long = lambda c: F.col(c).cast("long")
    return found.select(
        "row",
        "text",
        long("words.n_words").alias("n_words"),
        (F.length("text") - F.col("blanks")).cast("long").alias("word_chars"),
        long("n_symbols").alias("n_symbols"),
        long("lines.n_dup_lines").alias("n_dup_lines"),
        long("words.n_repeat_words").alias("n_repeat_words"),
        long("lines.n_lines").alias("n_lines"),
    )


def costs(sample: DataFrame, rules: dict[str, str]) -> dict[str, tuple[int, float]]:
    """How many rows of `sample` each rule rejects, and the seconds that judging them takes.

    A rule's time is the median of several runs, less that of a rule which only reads the text.
    """
    again = saved(sample, "sample").withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
    rejected, took = {}, {name: [] for name in ["", *rules]}
    for _ in range(RUNS + 1):
        for name, seconds in took.items():
            began = time.monotonic()
            rejected[name] = again.agg(F.count_if(F.expr(rules.get(name, "octet_length(text) < 0")))).first()[0] // REPEATS
            seconds.append(time.monotonic() - began)
    # The first run also compiles.
    seconds = {name: median(some[1:]) for name, some in took.items()}
    return {name: (rejected[name], max(0.0, seconds[name] - seconds[""]) / REPEATS) for name in rules}


def cheapest_first(measures: dict[str, tuple[int, float]]) -> list[str]:
    """The rules' names by rejections per second, most first; of those that reject nothing, the cheapest first."""
    least = 1e-6  # seconds, below which costs aren't told apart
    return sorted(measures, key=lambda name: (-measures[name][0] / max(measures[name][1], least), measures[name][1]))


def judged(docs: DataFrame, text: str = "text", rules: dict[str, str] = RULES, sample: float = SAMPLE) -> DataFrame:
    """Add the measures, `base_failed`, `rejected_by` and `kept` to every document.

    `n_words` and `word_chars` count words between ASCII white space and their characters,
    `n_symbols` the characters #*$%&|<>, `n_dup_lines` lines with a word that equal an earlier one,
    and `n_repeat_words` words in 3-word windows found more than once. A document fails at the base
    with fewer than 50 words, or more than half of them in repeated windows; else the first rule
    that rejects it is named. Which one that is depends on the measured order, `kept` does not.

    A null or empty text has no words and fails at the base. Repeated rows get equal verdicts; an
    empty table gives an empty table. Columns named like a result are replaced.
    """
    found = measured(docs, text)
    order = cheapest_first(costs(measured(docs.sample(sample, seed=7), text).drop("row"), rules))
    # CASE stops at the first rule that holds; the rest isn't computed.
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    verdict = reduce(lambda case, name: case.when(F.expr(rules[name]), name), order, F.when(F.col("base_failed"), None))
    found = found.withColumn("base_failed", failed).withColumn("rejected_by", verdict)
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by"]
    kept = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in [*results, "kept"]], *results, kept.alias("kept"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether it passes the quality rules."""
    found = judged(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
