"""Ranked search against scoring every text. All texts are made up for the tests."""

import math
import os
import re

import numpy as np
import pytest

from tarmac.operators.search import best_matches
from tarmac.plans import directory as G


def words(text):
    return {w for w in re.split("[ ,]", (text or "").lower()) if w}


def best(texts, searches, k=10):
    held = {i: words(t) for i, t in texts}
    counts = {}
    for found in held.values():
        for w in found:
            counts[w] = counts.get(w, 0) + 1
    out = []
    for search in sorted(searches):
        asked = words(search)
        scores = [(-round(sum(math.log(len(texts) / counts[w]) for w in sorted(asked & found)), 6), i) for i, found in held.items() if asked & found]
        out += [(search, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def same(got, want):
    got = sorted(map(tuple, got))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


@pytest.mark.parametrize("rare_texts", [0, 2, 12, 60, 1000])
def test_matches_equal_scoring_every_text(spark, rare_texts):
    random = np.random.default_rng(7)
    draw = lambda n: " ".join(f"W{int(x)}" for x in random.zipf(1.4, n) % 60)
    texts = [(i, draw(random.integers(0, 7))) for i in range(300)] + [(300, None), (301, ""), (302, " ,, "), (303, "w1,W1  w2,"), (304, "Ünder ünder")]
    searches = {draw(random.integers(1, 5)) for _ in range(60)} | {"", "nowhere", "W1 w1", "w2,w1", "ÜNDER w3"}
    texts_df = spark.createDataFrame(texts, "id long, text string")
    searches_df = spark.createDataFrame([(s,) for s in [*searches, *searches, None]], "search string")
    same(best_matches(texts_df, searches_df, 5, rare_texts).collect(), best(texts, searches, 5))


def test_empty_tables(spark):
    texts, searches = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([("a",)], "search string")
    assert best_matches(texts.limit(0), searches).count() == 0
    assert best_matches(texts, searches.limit(0)).count() == 0
    assert [tuple(r) for r in best_matches(texts, searches).collect()] == [("a", 1, 1, 0.0)]  # a word that all texts hold weighs nothing


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_airport_search(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = spark.read.parquet(f"{folder}/airports.parquet").collect()
    texts = [(r.id, " ".join(t for t in (r.name, r.municipality, r.keywords) if t is not None)) for r in rows]
    searches = {f"{r.municipality} {r.type.replace('_', ' ')}" for r in rows if r.municipality is not None}
    same(G.airport_text_search_query(spark, folder).collect(), best(texts, searches))
