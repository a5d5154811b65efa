"""Word splitting and word n-gram hashing over whole Arrow batches, without a Python loop per word.

A text is cut into words at ASCII white space (or at every byte outside a word alphabet), each
word gets a 64-bit hash, and a run of words gets one from a rolling polynomial over its words'
hashes. Everything is array arithmetic over the UTF-8 bytes of many texts at once. Batches are
taken in slices of half a megabyte, so memory does not follow the number of rows in a batch;
a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

_U = np.uint64
_BYTE_BASE, _WORD_BASES = 0x9E3779B97F4A7C15 | 1, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def alphabet(separators: bytes) -> np.ndarray:
    """A table that is True for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are what stands between blanks, tabs, line feeds, vertical tabs, form feeds and returns.
BLANKS = b" \t\n\x0b\x0c\r"
BY_BLANKS = alphabet(BLANKS)
#: Words are runs of ASCII letters and digits and of any characters beyond ASCII.
BY_SYMBOLS = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=_U) * _U(0x2545F4914F6CDD1D))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64; kept between calls."""
    if base not in _powers or len(_powers[base][0]) < n:
        m = max(n, SLICE_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(m, b, _U)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        if n > 4 * SLICE_BYTES:  # one very long text; don't hold on to tables of its size
            return both[0], both[1]
        _powers[base] = (both[0], both[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z and the capital letters U+00C0 to U+00DE of UTF-8 bytes in lower case."""
    out = data.copy()
    capital = (data >= 65) & (data <= 90)
    if len(data) > 1:
        capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[capital] += 32
    return out


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of scripts without blanks between words start and end in UTF-8 bytes.

    These are Thai, Lao, Burmese, Khmer, Chinese and Japanese.
    """
    at = np.flatnonzero(data >= 0xE0)
    a, b = data[at], data[at + 1]
    within = lambda low, high: (b >= low) & (b <= high)
    long = (a == 0xF0) & (b >= 0xA0)
    found = long | ((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xE0) & within(0xB8, 0xBB)) | ((a == 0xE1) & (within(0x80, 0x82) | within(0x9E, 0x9F)))
    found |= ((a == 0xE2) & (b >= 0xBA)) | ((a == 0xEF) & (within(0xA4, 0xAB) | within(0xBD, 0xBE)))
    return at[found], (at + 3 + long)[found]


class Words:
    """The words of some texts: where each starts and ends in `data`, and which text holds it.

    `first[i]` and `first[i + 1]` bound the words of text i. A null text has no words. With
    `characters`, each character of a script without blanks between words is a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray = BY_BLANKS, fold: bool = False, latin: bool = False, characters: bool = False):
        self.data, self.offsets = (lower(data) if latin else data), offsets
        self.fold = fold
        inside = table[self.data]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True
        if characters:
            for ends in _unspaced(self.data):
                edge[ends] = True
        at = np.flatnonzero(edge)
        keep = inside[at[:-1]] if len(data) else np.zeros(0, bool)
        self.starts, self.ends = at[:-1][keep], at[1:][keep]
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        up, down = powers(_BYTE_BASE, len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, _U)
        np.cumsum(_byte_codes(self.fold)[self.data] * up[:-1], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(_U))

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words where `keep` is True, joined by single blanks."""
        starts, sizes, text = self.starts[keep], (self.ends - self.starts)[keep], self.texts()[keep]
        later = np.r_[False, text[1:] == text[:-1]] if len(text) else np.zeros(0, bool)  # these get a blank before them
        ends = np.cumsum(sizes + later)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - later - (ends - sizes - later), sizes + later)
        data = self.data[source]
        data[(ends - sizes - 1)[later]] = 32
        bounds = np.r_[0, ends][np.searchsorted(text, np.arange(len(self.offsets)))]
        return pa.StringArray.from_buffers(len(self.offsets) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))

    def texts(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def runs(hashes: np.ndarray, length: int, second: bool = False) -> np.ndarray:
    """One hash for every `length` consecutive words, ignoring text borders; `second` gives an independent one."""
    if len(hashes) < length:
        return np.zeros(0, _U)
    base = _WORD_BASES[second]
    up, down = powers(base, len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, _U)
    np.cumsum((mix(hashes + _U(base)) if second else hashes) * up[:-1], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[: len(hashes) - length + 1])


def inside_text(first: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """True for each run of `length` words that lies within one text."""
    ok = np.ones(max(0, n_words - length + 1), bool)
    for back in range(1, length):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of bounded size: (first row, end row, bytes, offsets into them).

    A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
