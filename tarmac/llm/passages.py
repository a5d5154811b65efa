"""Remove passages that occur more than once anywhere in a corpus.

A passage is a run of `window` words. A first pass over the texts fills a count-min sketch, a
second one groups by exact fingerprint only those windows that the sketch takes for repeated.

Windows are counted in the sketch through their anchor, the 8-word run in them with the smallest
hash. Equal windows have equal anchors at equal places, so an anchor's count is never below its
windows' counts and no repeated window is missed, while only one word in about fourteen starts
an anchor and has to be counted.

Equal windows within one task are found there. A task sends each distinct window once, so a
passage that a third of all documents share does not gather in one place either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm import sketch
from tarmac.llm.tables import packed, quoted, read, with_results
from tarmac.llm.words import Words, inside_text, runs, text_slices

ANCHOR_WORDS = 8
#: Cells in each of the sketch's two rows; 32 MB in all.
SKETCH_WIDTH = 1 << 26
#: Windows that a task compares with each other at once.
HELD_WINDOWS = 2_000_000


def _slide(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every `span` neighbours."""
    out, have = values, 1
    while have * 2 <= span:
        out, have = pick(out[:-have], out[have:]), have * 2
    return pick(out[: len(values) - span + 1], out[span - have :]) if have < span else out


class _Windows:
    """The windows of some texts with their anchors' hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.words = Words(data, offsets)
        self.hashes = self.words.hashes()
        self.inside = inside_text(self.words.first, len(self.words), window)
        self.gram = min(ANCHOR_WORDS, window)
        self.span = window - self.gram + 1
        self.grams = runs(self.hashes, self.gram)
        self.low = _slide(self.grams, self.span, np.minimum) if self.inside.any() else np.zeros(len(self.inside), np.uint64)

    def anchors(self) -> np.ndarray:
        """Hashes of all places that are the anchor of a window around them."""
        if not self.inside.any():
            return np.zeros(0, np.uint64)
        edge = np.zeros(self.span - 1, np.uint64)
        highest = _slide(np.concatenate([edge, np.where(self.inside, self.low, np.uint64(0)), edge]), self.span, np.maximum)
        return self.grams[self.grams == highest]

    def repeated(self, counts: sketch.Sketch) -> np.ndarray:
        """Starts of the windows that the sketch takes for repeated."""
        at = np.flatnonzero(self.inside)
        low = self.low[at]
        change = np.flatnonzero(np.r_[True, low[1:] != low[:-1]]) if len(low) else at
        level = counts.level(low[change])
        return at[np.repeat(level >= sketch.FEW, np.diff(np.r_[change, len(low)]))]


def _compared(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Windows of one task: each distinct one once, and known repeats as spans of starts.

    `known` is 0 where other tasks must tell whether the window is repeated, else the number of
    consecutive starts that are.
    """
    hashes, checks, keys, starts = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((checks, hashes))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (checks[order][1:] != checks[order][:-1])]
    group = np.cumsum(new) - 1
    size = np.bincount(group)
    first = order[new]
    again = np.zeros(len(hashes), bool)
    again[order] = size[group] > 1
    at = np.flatnonzero(again)
    cut = np.flatnonzero(np.r_[True, (keys[at][1:] != keys[at][:-1]) | (starts[at][1:] != starts[at][:-1] + 1)]) if len(at) else at
    span = np.diff(np.r_[cut, len(at)])
    head = at[cut]
    # A span stands for itself, so its fingerprint only has to spread the spans evenly.
    return pa.record_batch(
        {
            "fingerprint": pa.array(np.concatenate([hashes[first], hashes[head] ^ keys[head].view(np.uint64) ^ starts[head].astype(np.uint64)]).view(np.int64)),
            "fingerprint2": pa.array(np.concatenate([checks[first], np.full(len(head), -1, np.int32)])),
            "key": pa.array(np.concatenate([keys[first], keys[head]])),
            "start": pa.array(np.concatenate([starts[first], starts[head]]).astype(np.int32)),
            "known": pa.array(np.concatenate([(size > 1).astype(np.int32), span.astype(np.int32)])),
        }
    )


def repeated_spans(keyed: DataFrame, window: int) -> DataFrame:
    """For each `key` of (key, text) the places where a repeated window starts.

    Returns (key, spans); a span is start * 2**32 + the number of consecutive starts.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(batch.column("text")):
            yield _Windows(data, offsets, window).anchors()

    counts = keyed.sparkSession.sparkContext.broadcast(sketch.count_keys(keyed.select("text"), keys, SKETCH_WIDTH, 2))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            key = batch.column("key").to_numpy()
            for row, _, data, offsets in text_slices(batch.column("text")):
                found = _Windows(data, offsets, window)
                at = found.repeated(counts.value)
                if len(at):
                    text = np.searchsorted(found.words.first, at, "right") - 1
                    check = (runs(found.hashes, window, second=True)[at] & np.uint64(0x7FFFFFFF)).astype(np.int32)
                    held.append((runs(found.hashes, window)[at], check, key[row + text], at - found.words.first[text]))
                    size += len(at)
                if size >= HELD_WINDOWS:
                    yield _compared(held)
                    held, size = [], 0
        if held:
            yield _compared(held)

    rows = keyed.select("key", "text").mapInArrow(candidates, "fingerprint long, fingerprint2 int, key long, start int, known int")
    same = F.count(F.lit(1)).over(Window.partitionBy("fingerprint", "fingerprint2"))
    found = rows.withColumn("same", same).where("known > 0 or same > 1")
    return found.groupBy("key").agg(F.collect_list(F.expr("shiftleft(cast(start as long), 32) + greatest(known, 1)")).alias("spans"))


def _kept(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for row, end, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets)
                some = spans.slice(row, end - row)
                flat, owner = some.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(end - row), some.value_lengths().fill_null(0).to_numpy())
                covered = np.zeros(len(words) + 1, np.int64)
                begin = words.first[owner] + (flat >> 32)
                np.add.at(covered, begin, 1)
                np.add.at(covered, begin + (flat & 0xFFFFFFFF) + window - 1, -1)
                keep = np.cumsum(covered)[:-1] == 0
                n = np.diff(np.r_[0, np.cumsum(keep)][words.first])
                yield pa.record_batch(
                    {
                        "row": batch.column("row").slice(row, end - row),
                        "kept": words.joined(keep),
                        "n_words": pa.array(words.counts.astype(np.int64)),
                        "n_removed": pa.array(words.counts - n),
                    }
                )

    return keep


def drop_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of `window` words which also starts anywhere else.

    All copies go, the first one included. Windows are judged on the texts as given, words are
    what stands between ASCII white space, and what is left is joined by single blanks. Adds
    `n_words` (before) and `n_removed`.

    A null or empty text has no words and becomes empty. Texts of fewer than `window` words stay
    as they are but for their blanks. Repeated rows are repeated passages. An empty table gives
    an empty table. Columns named like a result are replaced.
    """
    # The hash skips nulls, so it is told where they stand.
    values = [quoted(c).cast("string") for c in docs.columns]
    key = F.xxhash64(*values, *[v.isNull() for v in values])
    keyed = docs.select(key.alias("key"), quoted(text).alias("text"))
    spans = repeated_spans(keyed, window)
    rows = docs.select(key.alias("key"), packed(docs, text).alias("row"), quoted(text).alias("text"))
    joined = rows.join(spans, "key", "left").select("row", "text", "spans")
    schema = T.StructType([joined.schema["row"]]).add("kept", "string").add("n_words", "long").add("n_removed", "long")
    out = joined.mapInArrow(_kept(window), schema)
    return with_results(out, docs.columns, {text: F.col("kept"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")})


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word count, the words lost to repeated 35-word passages, and a digest of what is left."""
    kept = drop_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
