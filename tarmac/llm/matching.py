"""Find where documents share word n-grams with a table of short texts (templates).

A sketch of the templates' n-grams, of fixed size, goes to every task. Only document n-grams that
it doesn't exclude leave the task, to be joined with the templates' n-grams by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm import sketch
from tarmac.llm.tables import quoted, saved
from tarmac.llm.words import BY_SYMBOLS, Words, inside_text, runs, text_slices

#: Cells of the template sketch: 4 MB, enough to exclude nearly all n-grams beside a few million.
SKETCH_WIDTH = 1 << 24


def _grams(data: np.ndarray, offsets: np.ndarray, length: int, characters: bool) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words(data, offsets, BY_SYMBOLS, latin=True, characters=characters)
    at = np.flatnonzero(inside_text(words.first, len(words), length))
    return words, runs(words.hashes(), length)[at], at


def template_grams(templates: DataFrame, length: int, characters: bool = False) -> DataFrame:
    """Every word n-gram of (template, text): template, its size in words, the n-gram's hash and place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                words, grams, at = _grams(data, offsets, length, characters)
                text = words.texts()[at]
                yield pa.record_batch(
                    {
                        "template": batch.column("template").take(pa.array(row + text)),
                        "size": pa.array(words.counts[text].astype(np.int32)),
                        "gram": pa.array(grams.view(np.int64)),
                        "place": pa.array((at - words.first[text]).astype(np.int32)),
                    }
                )

    schema = T.StructType([templates.schema["template"]]).add("size", "integer").add("gram", "long").add("place", "integer")
    return templates.select("template", "text").mapInArrow(cut, schema)


def shared_grams(docs: DataFrame, id: str, text: str, grams: DataFrame, length: int, characters: bool = False) -> DataFrame:
    """For each document its id, its number of words and the n-grams it may share with `grams`.

    Returns (key, id, n_words, hits); a hit is the n-gram's hash and its place in the document.
    `key` tells rows apart even where ids repeat or are null; it is drawn once, when the rows are written. Words are runs of letters, digits and
    characters beyond ASCII, in lower case; with `characters`, as for `grams`, scripts without blanks
    have a word for each character. A null or empty text has no words.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("gram").to_numpy().view(np.uint64)

    known = docs.sparkSession.sparkContext.broadcast(sketch.count_keys(grams.select("gram"), keys, SKETCH_WIDTH, 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                words, grams, at = _grams(data, offsets, length, characters)
                hit = known.value.level(grams) > sketch.ABSENT
                at, grams = at[hit], grams[hit]
                bounds = np.searchsorted(at, words.first).astype(np.int32)
                place = at - words.first[np.searchsorted(words.first, at, "right") - 1]
                hits = pa.StructArray.from_arrays([pa.array(grams.view(np.int64)), pa.array(place.astype(np.int32))], ["gram", "at"])
                yield pa.record_batch({"id": batch.column("id").slice(row, end - row), "n_words": pa.array(words.counts.astype(np.int64)), "hits": pa.ListArray.from_arrays(pa.array(bounds), hits)})

    texts = docs.select(quoted(id).alias("id"), quoted(text).alias("text"))
    hit = T.StructType().add("gram", "long").add("at", "integer")
    schema = T.StructType([texts.schema["id"]]).add("n_words", "long").add("hits", T.ArrayType(hit))
    found = saved(texts.mapInArrow(find, schema).withColumn("key", F.monotonically_increasing_id()), "hits")
    known.destroy()
    return found
