"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

The file is a `tokenizers` JSON file of the kind that lower-cases text, drops white space and
marks the ends of words. Its vocabulary, merge list and split pattern are used as they stand.
Words repeat, so each task keeps the encodings of those it met lately.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import packed, quoted, read, with_results
from tarmac.llm.words import text_slices

#: Encodings of blank-separated strings that a task keeps; when there are more, it starts afresh.
KEPT = 400_000

_CONTROLS, _WHITE_SPACE = re.compile("[\x1c-\x1f]"), regex.compile(r"\s+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else one from U+0100 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printing else next(others)) for b in range(256)]


class WordBpe(dict):
    """Encodings of strings without white space, computed when first asked for: 32-bit ids, packed.

    A text is normalised and split into words as the file says. A word's bytes are symbols in a
    doubly linked list; a priority queue holds every neighbouring pair that can merge, by rank
    and then place. Merging a pair leaves queue entries behind whose symbols have changed since;
    they are skipped when they come up.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        # Keys and values are pairs of numbers packed in one: two symbols, and the merge's rank with its result.
        self.merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(pairs, 1)}
        self.parts: dict[str, bytes] = {}
        letters = _byte_letters()
        self.inner = [ids.get(c, -1) for c in letters]
        self.last = [ids.get(c + self.end, -1) for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.strings = np.full(max([*ids.values(), *self.special.values()]) + 1, "", object)
        for text, i in chain(ids.items(), self.special.items()):
            self.strings[i] = text

    def __missing__(self, string: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
            self.parts.clear()
        parts = self.parts
        ids = self[string] = b"".join([parts[w] if w in parts else parts.setdefault(w, self._merged(w)) for w in self.words(string)])
        return ids

    def _merged(self, word: str) -> bytes:
        data = word.encode()
        symbols = [*[self.inner[b] for b in data[:-1]], self.last[data[-1]]]
        n, merge = len(symbols), self.merges.get
        symbols.append(-1)  # stands beyond both ends and merges with nothing
        before, after = [n, *range(n)], list(range(1, n + 2))
        queue = [m * n + i for i in range(n - 1) if (m := merge(symbols[i] << 20 | symbols[i + 1]))]
        heapify(queue)
        while queue:
            m, i = divmod(heappop(queue), n)
            j = after[i]
            if merge(symbols[i] << 20 | symbols[j]) != m:
                continue  # stale: one of the two has merged since
            symbols[i] = new = m & 0xFFFFF
            symbols[j] = -1
            after[i] = k = after[j]
            before[k] = i
            if m := merge(new << 20 | symbols[k]):
                heappush(queue, m * n + i)
            h = before[i]
            if m := merge(symbols[h] << 20 | new):
                heappush(queue, m * n + h)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Each letter by itself: str.lower() would give a capital sigma at a word's end another form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split() also splits at four control characters that the vocabulary's pattern keeps.
        strings = text.split() if not _CONTROLS.search(text) else _WHITE_SPACE.split(text)
        return b"".join([self[s] for s in strings])

    def encode(self, text: str) -> bytes:
        """The packed ids of a text; a special token's own string gives its id."""
        if self.special_split is None or not self.special_split.search(text):
            return self._plain(text)
        parts = self.special_split.split(text)
        return b"".join([np.int32(self.special[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)])

    def decode(self, ids: np.ndarray) -> str:
        """The ids' vocabulary strings, one blank between them; the file names no other way to join them."""
        return " ".join(self.strings[ids].tolist())


_loaded: dict[str, WordBpe] = {}


def _tokenizer(spec: str) -> WordBpe:
    """The tokenizer of a file's text, built once per Python worker."""
    if spec not in _loaded:
        _loaded.clear()
        _loaded[spec] = WordBpe(json.loads(spec))
    return _loaded[spec]


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", back: str = "decoded") -> DataFrame:
    """Add the token ids of every whole text as an array, and the text that they decode to.

    `tokenizer` is the content of the JSON file. Null and empty texts, and such that hold white
    space alone, give an empty array. Equal texts have equal ids. An empty table gives an empty
    table. Columns named like a result are replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(spec.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("row").field(place)):
                whole = data.tobytes()
                found = [bpe.encode(whole[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                bounds = np.cumsum([0, *map(len, found)], dtype=np.int32) // 4
                flat = np.frombuffer(b"".join(found), np.int32)
                texts = pa.array([bpe.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
                yield pa.record_batch({"row": batch.column("row").slice(row, end - row), "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)), "back": texts})

    rows, place = docs.select(packed(docs).alias("row")), docs.columns.index(text)
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("back", T.StringType())])
    return with_results(rows.mapInArrow(encode, schema), docs.columns, {ids: F.col("ids"), back: F.col("back")})


def decoded(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for; a null or empty array gives an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(spec.value)
        for batch in batches:
            column = batch.column("ids")
            for row in range(0, len(column), 256):
                some = column.slice(row, 256)
                bounds = np.cumsum(np.r_[0, some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
                flat = some.flatten().to_numpy(zero_copy_only=False)
                yield pa.record_batch({"row": batch.column("row").slice(row, 256), "text": pa.array([bpe.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())})

    rows = docs.select(packed(docs).alias("row"), quoted(ids).alias("ids"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return with_results(rows.mapInArrow(decode, schema), docs.columns, {text: F.col("text")})


def token_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text decoded from them.

    `tokenizer` is the path of the JSON file, by default word_bpe_49k.json in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    docs = encoded(read(spark, folder, "documents").select("doc_id", "text"), spec)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
