"""Array views of Arrow text columns: bytes, words and word hashes.

Text columns reach Python as Arrow batches.  The functions here work on the
column's own byte buffer, a few megabytes at a time, so a batch costs a fixed
amount of memory beside the batch itself and no Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  Everything else separates words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
HASH_SPAN = 1 << 20

_BYTES = np.arange(256)
IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
IS_LETTER = IS_UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
IS_WORD = IS_LETTER | ((_BYTES >= 48) & (_BYTES <= 57))
LOWER = np.where(IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, HASH_SPAN + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, row offsets)`` of consecutive rows
    holding about ``max_bytes`` together; a longer row comes alone.  Null
    reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of one slice.

    ``starts`` and ``ends`` are byte positions, ``hashes`` 64-bit values of
    the lower-cased words, and the words of row ``r`` are those from
    ``rows[r]`` to ``rows[r + 1]``.  ``prefixes[n]`` holds the hashes of the
    words' first ``n`` bytes (whole shorter words hash to 0).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = ()):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = IS_WORD[data]
        edge = inside[1:] != inside[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # a row ends and the next begins inside a run
        marks = np.flatnonzero(edge)
        if len(joined):
            joined = np.unique(joined)
            marks = np.sort(np.concatenate([marks, joined, joined]))
        self.starts, self.ends = marks[0::2], marks[1::2]
        self.rows = np.searchsorted(self.starts, offsets)
        self.hashes, self.prefixes = _word_hashes(data, self.starts, self.ends, prefixes)

    def __len__(self) -> int:
        return len(self.starts)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def _word_hashes(data, starts, ends, prefixes):
    hashes = np.empty(len(starts), dtype=np.uint64)
    short = {n: np.zeros(len(starts), dtype=np.uint64) for n in prefixes}
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_SPAN, "right")))
        base, span = starts[first], ends[last - 1] - starts[first]
        powers, inverse = _power_table(_BASE, span + 1), _power_table(_BASE_INVERSE, span + 1)
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[LOWER[data[base : base + span]]] * powers[:span], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        scale = inverse[begin]
        hashes[first:last] = mix((sums[end] - sums[begin]) * scale)
        for n, out in short.items():
            long = end - begin >= n
            out[first:last][long] = mix((sums[(begin + n)[long]] - sums[begin[long]]) * scale[long])
        first = last
    return hashes, short


def word_hash(text: str) -> int:
    """The hash under which :class:`Words` lists a single word."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return int(_word_hashes(data, np.array([0]), np.array([len(data)]), ())[0][0])


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one row, in text order,
    and the row boundaries of that list."""
    counts = np.maximum(np.diff(words.rows) - size + 1, 0)
    rows = np.concatenate([[0], np.cumsum(counts)])
    if not rows[-1]:
        return np.empty(0, np.uint64), rows
    at = np.arange(rows[-1]) + np.repeat(words.rows[:-1] - rows[:-1], counts)
    value = np.zeros(rows[-1], dtype=np.uint64)
    for step in range(size):
        value = mix(value + words.hashes[at + step] + np.uint64(step + 1))
    return value, rows


def sums_by_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``rows`` bounds (0 where empty)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[rows[1:]] - total[rows[:-1]]


def with_text_results(
    df: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], fields: list[StructField], text: str = "text"
) -> DataFrame:
    """``df`` with ``fields`` appended, computed from its text column batch by
    batch.  Columns of ``df`` that carry one of the new names are replaced."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in [*kept, *fields]]
    read = list(dict.fromkeys([*(f.name for f in kept), text]))
    count = len(kept)

    def run(batches):
        for batch in batches:
            column = batch.column(read.index(text))
            yield pa.RecordBatch.from_arrays([*batch.columns[:count], *compute(column)], names=names)

    return df.select(*[f"`{c}`" for c in read]).mapInArrow(run, StructType([*kept, *fields]))
