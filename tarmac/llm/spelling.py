"""Group the spelling variants of words: find words one edit apart and the common form of each.

All words of a corpus form a finite acceptor, in which words share their beginnings and, once it is
minimised, their endings. Following it twice at the same time, with one edit allowed on the way,
gives all pairs of words that differ by one edit, without comparing words that differ by more.

The acceptor of a large vocabulary fits no single task. But a word's halves can't both be hit by one
edit: a pair has its first half in common, or its second. So the machine is taken apart by its states
after the first half; a second one reads words from their ends. Each part only needs the words behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import ascii_lower
from tarmac.llm.tables import quoted, read, saved

#: Shorter and rarer words are left out.
LEAST_CHARS, LEAST_COUNT = 5, 3
#: A form must be so many times as frequent as the word that it stands for.
TIMES = 2
#: One in so many runs of letters loses a letter, as if mistyped.
TYPO_RATE = 97

_LETTERS = "A-Za-zÀ-ÿ"


class Acceptor:
    """A minimised acceptor of sorted words: `arcs[state]` leads on by letter, `final` states end a word."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        open_ends: list[tuple[dict[str, int], bool]] = [({}, False)]  # states along the last word
        last = ""

        def close(depth: int) -> None:
            while len(open_ends) > depth + 1:
                arcs, final = open_ends.pop()
                key = (final, *arcs.items())
                if key not in known:
                    known[key] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                open_ends[-1][0][last[len(open_ends) - 1]] = known[key]

        for word in words:
            same = 0
            while same < min(len(word), len(last)) and word[same] == last[same]:
                same += 1
            close(same)
            open_ends += [({}, False) for _ in word[same:]]
            open_ends[-1] = (open_ends[-1][0], True)
            last = word
        close(0)
        self.start = len(self.arcs)
        self.arcs.append(open_ends[0][0])
        self.final.append(open_ends[0][1])

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that differ by one replaced, inserted or deleted letter, each once.

        Both words are followed at once. `edit` is None before the edit. Behind a deleted letter it
        is that letter: it must not follow at once, or the same pair would be found for each letter of a run.
        """
        arcs, final = self.arcs, self.final
        stack = [(self.start, self.start, None, None)]
        while stack:
            p, q, edit, way = stack.pop()
            if edit is not None:
                if final[p] and final[q]:
                    yield _spelled(way)
                for a, to in arcs[p].items():
                    if a in arcs[q] and a != edit:
                        stack.append((to, arcs[q][a], "", (way, a, a)))
                continue
            for a, to in arcs[p].items():
                stack.append((to, to, None, (way, a, a)))
                stack.append((to, p, a, (way, a, "")))
                stack += [(to, other, "", (way, a, b)) for b, other in arcs[p].items() if a < b]


def _spelled(way: tuple) -> tuple[str, str]:
    one, two = [], []
    while way:
        way, a, b = way
        one.append(a)
        two.append(b)
    return "".join(reversed(one)), "".join(reversed(two))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each part of the machine, from rows sorted by part."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("size", "backward", "half", "rest", "n"))))
    held: list[tuple[str, str, int]] = []
    for (size, backward, half), part in groupby(rows, key=lambda row: row[:3]):
        counts = {rest: n for *_, rest, n in part}
        if len(counts) < 2:
            continue
        least, first = size - len(half), size // 2
        for one, two in Acceptor(list(counts)).near_pairs():
            if min(len(one), len(two)) != least:
                continue  # both are of the longer size; another part has them
            a, b = (one[::-1] + half, two[::-1] + half) if backward else (half + one, half + two)
            if backward and a[:first] == b[:first]:
                continue  # found by the first half
            held += [(a, b, counts[two]), (b, a, counts[one])]
            if len(held) >= 100_000:
                yield _pairs(held)
                held = []
    if held:
        yield _pairs(held)


def _pairs(held: list[tuple[str, str, int]]) -> pa.RecordBatch:
    word, near, n = zip(*held)
    return pa.record_batch({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(n, pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one edit: (word, near, near_n), in both directions.

    `words` holds distinct non-null `word`s of two letters or more with their counts `n`. An edit
    inserts, deletes or replaces one code point.
    """
    size = F.length("word")
    # A pair belongs to the size of its shorter word, so each word takes part with its own size and the next smaller one.
    sized = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"))
    first, second = F.expr("left(word, size div 2)"), F.expr("right(word, size - size div 2)")
    halves = F.array(
        F.struct(F.lit(False).alias("backward"), first.alias("half"), F.expr("substr(word, size div 2 + 1)").alias("rest")),
        F.struct(F.lit(True).alias("backward"), second.alias("half"), F.reverse(F.expr("left(word, length(word) - size + size div 2)")).alias("rest")),
    )
    parts = sized.select("size", "n", F.inline(halves)).repartition("size", "backward", "half").sortWithinPartitions("size", "backward", "half", "rest")
    return parts.mapInArrow(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where a word's forms lead. Each round doubles the steps looked ahead."""
    roots = saved(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).where("next <> root")
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each word its most frequent near word, if it is common enough to be the word's right form.

    `words` holds distinct words of two letters or more and their counts, (word, n). Returns word, n,
    n_near (number of words one edit away), form (that with the largest count, the smallest in
    code-point order of equal ones; null if it isn't at least `times` as frequent), form_n, and root:
    the last word that forms lead to, or the word itself. Null words are left out. An empty table
    gives an empty table.
    """
    words = saved(words.where("word is not null").select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * times
    formed = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
    formed = saved(formed, "forms")
    return formed.join(_roots(formed), "word")


def word_counts(docs: DataFrame, id: str = "doc_id", text: str = "text", typo_rate: int = TYPO_RATE) -> DataFrame:
    """How often each word occurs in the whole texts, (word, n), after mistyping one in `typo_rate`.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased. Which runs
    lose a letter, and which letter, is drawn from a hash of the document's id and the run, so a
    corpus without typing errors gets some to find; 0 leaves all as they are. A null text has no
    words, and a null id counts as an empty one.
    """
    runs = F.explode(F.split(ascii_lower(quoted(text)), f"[^{_LETTERS}]+"))
    words = docs.select(F.coalesce(quoted(id).cast("string"), F.lit("")).alias("id"), runs.alias("word")).where("word <> ''")
    if typo_rate:
        drawn = F.crc32(F.concat("id", F.lit(":"), "word").cast("binary"))
        # Spark may look at empty strings before it drops them, hence the 1.
        at = (drawn % F.greatest(F.length("word"), F.lit(1))).cast("int")
        lost = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(drawn % typo_rate == 0, lost).otherwise(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of five letters or more that occurs three times, with its near words, form and root."""
    words = word_counts(read(spark, folder, "documents")).where((F.length("word") >= LEAST_CHARS) & (F.col("n") >= LEAST_COUNT))
    return spelling_variants(words).select("word", "n", "n_near", "form", "form_n", "root")
