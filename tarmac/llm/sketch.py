"""Count-min sketches of 64-bit keys, built per partition and merged by Spark.

Each partition counts its keys in `depth` rows of `width` cells and sends only the cells it
touched. Cells meet by block, so merging needs memory for a block's counters and not for the
partitions that touched it. What remains is two bits per cell: never seen, seen once, a few
times, or often. A key's level is the smallest over its cells, so it can be too high but never
too low. The finished sketch has a fixed size whatever the input, which makes it safe to send to
every executor; when far more keys are counted than it has cells, it excludes less, and whatever
uses it does more exact work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Levels of a key: absent, counted once, fewer than OFTEN times, OFTEN times or more.
ABSENT, ONCE, FEW, MANY = range(4)
OFTEN = 16

_BLOCK = 1 << 15  # cells of a block; an offset in it fits 16 bits
_FLUSH = 4_000_000  # cells held back before a partition sends them
_ROW_SALTS = (0x9FB21C651E98DF25, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7)


class Sketch:
    """A finished sketch; `levels` holds four cells a byte."""

    def __init__(self, levels: np.ndarray, width: int, depth: int):
        self.levels, self.width, self.depth = levels, width, depth

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Upper bound of each key's level."""
        out = np.full(len(keys), MANY, np.uint8)
        for row in range(self.depth):
            cell = _cells(keys, self.width, row)
            np.minimum(out, (self.levels[cell >> 2] >> ((cell & 3) << 1).astype(np.uint8)) & 3, out=out)
        return out


def _cells(keys: np.ndarray, width: int, row: int) -> np.ndarray:
    spread = (keys ^ (keys >> np.uint64(29))) * np.uint64(_ROW_SALTS[row])
    return (spread >> np.uint64(64 - width.bit_length() + 1)).astype(np.int64) + row * width


def _partition_cells(keys: Iterator[np.ndarray], width: int, depth: int) -> Iterator[pa.RecordBatch]:
    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        cut = np.flatnonzero(np.r_[True, (cells[1:] // _BLOCK) != (cells[:-1] // _BLOCK), True]) if len(cells) else np.zeros(1, int)
        offsets, counts = (cells % _BLOCK).astype(np.uint16), np.minimum(counts, OFTEN).astype(np.uint8)
        return pa.record_batch(
            {
                "block": pa.array((cells[cut[:-1]] // _BLOCK).astype(np.int32)),
                "offsets": pa.array([offsets[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
            }
        )

    held, size = [], 0
    for some in keys:
        for row in range(depth):
            held.append(_cells(some, width, row).astype(np.uint32))
        size += depth * len(some)
        if size >= _FLUSH:
            yield send(held)
            held, size = [], 0
    if size:
        yield send(held)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, offsets, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            cells = blocks.setdefault(block, np.zeros(_BLOCK, np.uint8))
            at = np.frombuffer(offsets, np.uint16)
            cells[at] = np.minimum(cells[at] + np.frombuffer(counts, np.uint8), OFTEN)
    for block, cells in blocks.items():
        level = ((cells >= 1).astype(np.uint8) + (cells >= 2) + (cells >= OFTEN)).reshape(-1, 4)
        packed = level[:, 0] | level[:, 1] << 2 | level[:, 2] << 4 | level[:, 3] << 6
        yield pa.record_batch({"block": pa.array([block], pa.int32()), "levels": pa.array([packed.tobytes()], pa.binary())})


def count_keys(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int, depth: int) -> Sketch:
    """Count the 64-bit keys that `keys` yields for the batches of `df`.

    `width` is the number of cells in a row, a power of two of at least 32,768. The result takes
    depth * width / 4 bytes. An empty table gives a sketch in which every key is absent.
    """
    if width < _BLOCK or width & (width - 1) or not 1 <= depth <= len(_ROW_SALTS):
        raise ValueError(f"width must be a power of two of at least {_BLOCK}, depth 1 to {len(_ROW_SALTS)}")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_cells((some for batch in batches for some in keys(batch)), width, depth)

    merged = df.mapInArrow(cells, "block int, offsets binary, counts binary").repartition("block").mapInArrow(_merge, "block int, levels binary")
    levels = np.zeros(depth * width // 4, np.uint8)
    for row in merged.toLocalIterator(prefetchPartitions=True):  # depth * width / 32768 rows of 8 KB
        levels[row.block * _BLOCK // 4 : (row.block + 1) * _BLOCK // 4] = np.frombuffer(row.levels, np.uint8)
    return Sketch(levels, width, depth)
