"""Word counts, near words and forms against brute force. All texts are made up for the tests."""

import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from tarmac.llm import spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows, rate):
    """Words and counts of (id, text) rows."""
    counts = Counter()
    for id, text in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            word = run.translate(LOWER)
            h = crc32(f"{'' if id is None else id}:{word}".encode())
            if rate and h % rate == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, times=2):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = [n, len(near), *((best, counts[best]) if best and counts[best] >= times * n else (None, None))]
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word].append(root)
    return {word: tuple(row) for word, row in out.items()}


def found(spark, counts):
    df = spark.createDataFrame([*counts.items()], "word string, n long")
    rows = spelling.spelling_variants(df).collect()
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("letters", ["ab", "aé", "abcdefghij"])
def test_near_words_equal_a_comparison_of_all_pairs(spark, letters):
    random = np.random.default_rng(len(letters))
    words = {"".join(random.choice(list(letters), n)) for n in random.integers(1, 9, 400)}
    counts = {w: int(random.integers(1, 40)) for w in words}
    assert found(spark, counts) == variants(counts)


def test_chains_runs_and_very_long_words(spark):
    counts = {"hello": 100, "helo": 3, "helllo": 40, "hellllo": 9, "hellllow": 1, "x" * 9000: 5, "x" * 9001: 50, "x" * 4000 + "y" + "x" * 5000: 2, "alone": 7}
    got = found(spark, counts)
    assert got == variants(counts)
    assert got["hellllow"][4] == "hello" and got["alone"] == (7, 0, None, None, "alone")


def test_a_null_word_and_an_empty_table(spark):
    assert found(spark, {None: 4, "alone": 1}) == {"alone": (1, 0, None, None, "alone")}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("rate", [0, 1, 5])
def test_word_counts(spark, rate):
    rows = [(1, "The Colour, the color; THE COLOUR"), (2, None), (3, ""), (3, "Ünique Éclair × ÷ naïve Ωmega don't x2y"), (None, "nobody's own text"), (1, "The Colour"), (4, "aB" * 30_000)]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, word string")
    got = spelling.word_counts(docs, typo_rate=rate).collect()
    want = counted(rows, rate)
    want.pop("", None)
    assert {r.word: r.n for r in got if r.word} == want
