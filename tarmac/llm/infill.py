"""Turn documents into fill-in-the-middle examples, and back.

A document is cut into a prefix, a middle and a suffix, and these are put in an order in which the
middle comes last, each behind its marker. A model trained on such texts learns to fill gaps.

Documents can be very long, so none is put together in memory. Each is sent as pieces, keyed by the
document and the piece's place in the output. Spark brings a document's pieces together and sorts
them; whatever reads them sees the output pass by in order. To restore the text, the pieces are
sorted once more by their place in it, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.llm.tables import quoted, read

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents that stay as they are, and of the others that have their suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Code points of a piece, and of the pieces that a task puts in one batch.
PIECE_CHARS, BATCH_CHARS = 1 << 16, 1 << 21

_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_OF_DOCUMENT = ["id", "n", "form", "prefix_chars", "middle_chars"]


def arranged(text: str, id: object, seed: int = 1) -> tuple[str, int | None, int | None, list[tuple[str, int, int]]]:
    """How a document is cut: form, prefix and middle size, and (marker, start, end) in output order.

    Everything is drawn from a hash of the seed and the id, so a repeated run cuts alike.
    """
    digest = sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in _ORDER):
        return "plain", None, None, [("", 0, n)]
    a, b = sorted((one % (n + 1), two % (n + 1)))
    first, last = (PREFIX, 0, a), (SUFFIX, b, n)
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return "spm", a, b - a, [last, first, (MIDDLE, a, b)]
    return "psm", a, b - a, [first, last, (MIDDLE, a, b)]


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size, measured by the text in one column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text] or "") + 64
        if size >= BATCH_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1000).columns))


def infill_pieces(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """The rearranged documents as pieces: (key, key2, place, piece, id, n, form, prefix_chars, middle_chars).

    The keys stand for the document and `place` counts its pieces from 0; a document's pieces lie in
    one partition, in order, and joined they are its output. `form` is `psm` or `spm` by the order of
    the parts, or `plain` for a text that stays as it is: one in ten, all empty ones and those that
    hold a marker. `n` is the text's size and the last two columns are those of its parts (null if
    plain), in code points.

    A null text is empty. Rows with equal ids are told apart by their texts; a fully repeated row
    repeats its pieces. An empty table gives an empty table.
    """
    whole = F.coalesce(quoted(text), F.lit(""))
    keyed = docs.select(F.xxhash64(quoted(id), whole).alias("key"), F.xxhash64(F.lit(1), quoted(id), whole).alias("key2"), quoted(id).alias("id"), whole.alias("text"))
    id_type = keyed.schema["id"].dataType
    schema = T.StructType().add("key", "long").add("key2", "long").add("place", "integer").add("piece", "string").add("id", id_type)
    schema = schema.add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long")

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, key2, name, text in rows:
            form, prefix, middle, parts = arranged(text, name, seed)
            place = 0
            for marker, start, end in parts:
                for at in range(start, max(end, start + 1), PIECE_CHARS):
                    piece = text[at : min(end, at + PIECE_CHARS)]
                    yield key, key2, place, marker + piece if at == start else piece, name, len(text), form, prefix, middle
                    place += 1

    arrow = to_arrow_schema(schema)
    pieces = keyed.mapInArrow(lambda batches: _batches(cut(_rows(batches)), arrow, 3), schema)
    return pieces.repartition("key", "key2").sortWithinPartitions("key", "key2", "place")


def _documents(rows: Iterator[tuple], place: int = 2) -> Iterator[tuple[tuple, bool, int]]:
    """Each piece once, whether it is its document's last, and how often the document's row is repeated."""
    held, copies = None, 1
    for row in rows:
        if held and row[:2] == held[:2]:
            if row[place] == held[place]:
                copies += row[place] == 0
                continue
            yield held, False, copies
        elif held:
            yield held, True, copies
            copies = 1
        held = row
    if held:
        yield held, True, copies


def infilled(pieces: DataFrame) -> DataFrame:
    """The pieces put together: one row per document with its whole rearranged text as `output`."""
    schema = T.StructType([pieces.schema[c] for c in _OF_DOCUMENT]).add("output", "string")

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        parts = []
        for row, last, copies in _documents(rows):
            parts.append(row[3])
            if last:
                yield from [(*row[4:9], "".join(parts))] * copies
                parts = []

    arrow = to_arrow_schema(schema)
    return pieces.mapInArrow(lambda batches: _batches(join(_rows(batches)), arrow, 5), schema)


def infill_digests(pieces: DataFrame) -> DataFrame:
    """One row per document: id, n, form, prefix_chars, middle_chars, and SHA-256 digests of two texts.

    `output_sha256` is that of the rearranged text, `restored_sha256` that of the text rebuilt from
    it: a marker opens each part, and the parts are sorted back. Neither text is ever whole in memory.
    """
    fields = [pieces.schema[c] for c in ["key", "key2"]]
    told = [pieces.schema[c] for c in _OF_DOCUMENT]
    back = T.StructType(fields).add("place", "long").add("piece", "string")
    back = T.StructType([*back.fields, *told]).add("copies", "integer").add("output_sha256", "string")

    def read_out(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, part = sha256(), 0
        for (key, key2, place, piece, *document), last, copies in _documents(rows):
            digest.update(piece.encode())
            if document[2] != "plain" and piece[:3] in _ORDER:
                part, piece = _ORDER[piece[:3]], piece[3:]
            yield key, key2, part << 32 | place, piece, *document, copies, digest.hexdigest() if last else None
            if last:
                digest, part = sha256(), 0

    out = T.StructType(told).add("output_sha256", "string").add("restored_sha256", "string")

    def put_back(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, output, copies, held = sha256(), None, 1, None
        for key, key2, _, piece, *document, n, whole in rows:
            if held and held != (key, key2):
                yield from [(*told_last, output, digest.hexdigest())] * copies
                digest, output, copies = sha256(), None, 1
            held, told_last = (key, key2), document
            digest.update(piece.encode())
            output, copies = whole or output, max(copies, n)
        if held:
            yield from [(*told_last, output, digest.hexdigest())] * copies

    first, second = to_arrow_schema(back), to_arrow_schema(out)
    parts = pieces.mapInArrow(lambda batches: _batches(read_out(_rows(batches)), first, 3), back)
    return parts.sortWithinPartitions("key", "key2", "place").mapInArrow(lambda batches: _batches(put_back(_rows(batches)), second, 5), out)


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of its new text and of the text restored from it."""
    digests = infill_digests(infill_pieces(read(spark, folder, "documents")))
    return digests.withColumnRenamed("id", "doc_id")
