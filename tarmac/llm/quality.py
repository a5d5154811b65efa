"""A quality classifier for texts: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Shallow trees are boosted on one feature after the other,
round and round, and added up in that feature's lookup table; then the pairs of features that
explain most of what is left get tables of their own. A text's score is the sum of its bins'
entries, so every feature's part in it can be read off.

Features come from the text alone. Tables are fitted on a bounded sample of labelled texts, and all
texts are scored where they lie, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import packed, quoted, read, with_results
from tarmac.llm.words import Words, inside_text, runs, text_slices

#: At most so many labelled texts are used to fit the model, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Texts with at least this score count as good; low, so that a doubtful text stays.
GOOD_SCORE = 0.3

BINS, ROUNDS, PAIRS, RATE = 32, 60, 5, 0.2

FEATURES = ["words", "word_length", "line_length", "capitals", "digits", "symbols", "exclamations", "bars", "stops", "beyond_ascii", "repeated_words", "repeated_windows", "longest_word", "short_words"]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text."""
    words = Words(data, offsets)
    n, texts = np.maximum(words.counts, 1), len(offsets) - 1
    size = (words.ends - words.starts).astype(float)
    text = words.texts()
    chars = np.maximum(np.bincount(text, size, texts), 1)

    def share(table: str | np.ndarray) -> np.ndarray:
        """Occurrences of some bytes in each text."""
        if isinstance(table, str):
            chosen = np.zeros(256, bool)
            chosen[list(table.encode())] = True
            table = chosen
        return np.diff(np.searchsorted(np.flatnonzero(table[data]), offsets))

    def again(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """How many of each text's hashes repeat an earlier one of it."""
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        return np.bincount(owner[order][1:][same], minlength=texts)

    hashes = words.hashes()
    whole = inside_text(words.first, len(words), 3)
    longest = np.zeros(texts)
    np.maximum.at(longest, text, size)
    byte = np.arange(256)
    return np.column_stack(
        [
            np.log1p(words.counts),
            chars / n,
            chars / (share("\n") + 1),
            share((byte >= 65) & (byte <= 90)) / chars,
            share("0123456789") / chars,
            share("#*$%&<>=_{}\\") / n,
            share("!") / n,
            share("|") / n,
            share(".?") / n,
            share(byte >= 0xC3) / chars,
            again(hashes, text) / n,
            again(runs(hashes, 3)[whole], text[: len(whole)][whole]) / n,
            np.log1p(longest),
            np.bincount(text, size <= 3, texts) / n,
        ]
    )


def _spread(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over a feature's bins, as one value per bin."""
    parts = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None)
        for part in parts:
            low, high = part
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high]) + 1e-3
            if high - low > 1:
                left, right = g[:-1] ** 2 / w[:-1], (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1e-3)
                gain = left + right - g[-1] ** 2 / w[-1]
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (gain[at], (part, low + at + 1))
        if best[1] is None:
            break
        part, cut = best[1]
        parts.remove(part)
        parts += [(part[0], cut), (cut, part[1])]
    out = np.empty(len(gradient))
    for low, high in parts:
        out[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1.0)
    return out


def _cut_at(gradient: np.ndarray, weight: np.ndarray, cut: int) -> np.ndarray:
    """A tree over two features: one cut across the first, then a tree over the second on either side of it."""
    sides = slice(cut), slice(cut, None)
    return np.vstack([np.tile(_spread(gradient[s].sum(0), weight[s].sum(0)), (len(gradient[s]), 1)) for s in sides])


class Model(NamedTuple):
    """Bin borders per feature, a table per feature, and tables of pairs over quarters of the bins."""

    borders: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(b, x[:, i], "right") for i, b in enumerate(self.borders)]).astype(np.int64)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        bins = self.binned(x)
        total = self.start + self.tables[np.arange(len(self.borders)), bins].sum(1)
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] // 4, bins[:, j] // 4]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost the tables on rows of features and their labels, 0 or 1. Without rows, every score is 0.5."""
    borders = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = Model(borders, float(np.log(share / (1 - share))), np.zeros((len(borders), BINS)), {})
    if not len(x):
        return model
    bins, total = model.binned(x), np.full(len(x), model.start)

    def step() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(len(borders)):
            gradient, weight = step()
            added = RATE * _spread(np.bincount(bins[:, i], gradient, BINS), np.bincount(bins[:, i], weight, BINS))
            model.tables[i] += added
            total += added[bins[:, i]]

    side = BINS // 4
    cells = {(i, j): bins[:, i] // 4 * side + bins[:, j] // 4 for i, j in combinations(range(len(borders)), 2)}
    gradient, weight = step()
    gain = {pair: (np.bincount(cell, gradient, side**2) ** 2 / (np.bincount(cell, weight, side**2) + 1)).sum() for pair, cell in cells.items()}
    for _ in range(ROUNDS // 4):
        for pair in sorted(gain, key=gain.get)[-PAIRS:]:
            gradient, weight = step()
            g, w = (np.bincount(cells[pair], v, side**2).reshape(side, side) for v in (gradient, weight))
            added = RATE * max((_cut_at(g, w, c) for c in range(1, side)), key=lambda t: (g * t - w * t**2 / 2).sum())
            model.pairs[pair] = model.pairs.get(pair, 0) + added
            total += added.ravel()[cells[pair]]
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            flat = pa.array(features(data, offsets).ravel())
            bounds = pa.array(np.arange(0, len(flat) + 1, len(FEATURES), np.int32))
            yield pa.record_batch({"id": batch.column("id").slice(row, end - row), "label": batch.column("label").slice(row, end - row), "x": pa.ListArray.from_arrays(bounds, flat)})


def fitted(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = FIT_ROWS) -> Model:
    """A model of `label` (0 or 1) for the documents' texts, from at most `rows` of the labelled ones."""
    known = labels.where(quoted(label).isin(0, 1)).select(quoted(id).alias("id"), quoted(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(rows)
    texts = docs.select(quoted(id).alias("id"), quoted(text).alias("text")).join(F.broadcast(chosen), "id")
    schema = T.StructType([texts.schema["id"]]).add("label", "double").add("x", T.ArrayType(T.DoubleType()))
    # One text for each id, so that the bound also holds where ids repeat.
    sample = texts.select("id", "label", "text").mapInArrow(_featured, schema).groupBy("id").agg(F.min(F.struct("label", "x")).alias("one")).select("one.*").toPandas()
    # In the order of their values, so that the fit doesn't depend on the order in which tasks end.
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, sample["label"].to_numpy()))
    return fit(x[order], sample["label"].to_numpy()[order])


def scored(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add each whole text's probability of being good.

    A null or empty text is scored like any other, as one without words. Equal texts have equal
    scores. An empty table gives an empty table. A column named like the result is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("row").field(place)):
                yield pa.record_batch({"row": batch.column("row").slice(row, end - row), "score": pa.array(own.scores(features(data, offsets)))})

    rows, place = docs.select(packed(docs).alias("row")), docs.columns.index(text)
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return with_results(rows.mapInArrow(rate, schema), docs.columns, {score: F.col("score")})


def held_out(id: str) -> F.Column:
    """Whether a document is kept out of fitting, a fifth of all by their ids."""
    return F.crc32(quoted(id).cast("string").cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and verdict, and whether its label was kept out of fitting."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fitted(docs, read(spark, folder, "labels").where(~held_out("doc_id")))
    return scored(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
