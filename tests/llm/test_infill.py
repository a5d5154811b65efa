"""Fill-in-the-middle examples against a plain rearrangement of whole texts. All texts are made up for the tests."""

from collections import Counter
from hashlib import sha256

import pytest

from tarmac.llm import infill


def example(id, text, seed=1):
    text = text or ""
    n, digest = len(text), sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return ("spm", a, b - a, s + p + m) if h[3] % 100 < 20 else ("psm", a, b - a, p + s + m)


TEXTS = [None, "", " ", "a", "short text", "line\nline\r\n\t", "Ünïcode 😀 \U0001f469\u200d\U0001f680 é" * 9, "holds <S> a marker", "near < P> <p> <<P", "S><P", "ab" * 40_000, "<" * 70, "M>" * 70]


@pytest.mark.parametrize("size", [1, 7, 1 << 16])
def test_examples_and_round_trip(spark, monkeypatch, size):
    monkeypatch.setattr(infill, "PIECE_CHARS", size)
    texts = [t for t in TEXTS if size > 1 or len(t or "") < 1000]
    rows = [(i * 40 + j, t) for i in range(6) for j, t in enumerate(texts)] + [(None, "no id"), (None, None), (5, "same id"), (5, "other text"), *[(7, "repeated row")] * 3]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, piece string, `a.key` string")
    pieces = infill.infill_pieces(docs)
    want = Counter((i, len(t or ""), *example(i, t)) for i, t in rows)
    assert Counter(map(tuple, infill.infilled(pieces).collect())) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = Counter((i, len(t or ""), *example(i, t)[:3], digest(example(i, t)[3]), digest(t or "")) for i, t in rows)
    assert Counter(map(tuple, infill.infill_digests(pieces).collect())) == want


def test_an_empty_table(spark):
    pieces = infill.infill_pieces(spark.createDataFrame([], "doc_id string, text string"))
    assert infill.infilled(pieces).count() == infill.infill_digests(pieces).count() == 0
