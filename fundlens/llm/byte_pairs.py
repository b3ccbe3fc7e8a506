"""Byte-level byte-pair encoding and decoding as a tree reduction.

Encodings of neighbouring stretches of bytes can be joined into the encoding
of the whole, so a stretch is encoded by halves.  Near the cut the halves'
tokens may be wrong, so a join encodes a window around it anew.  A row of
tokens is the right encoding exactly when every two neighbours, encoded
together, stay the same two tokens: merging works on the cheapest pair first,
so a merge that crosses a border of the whole would also cross it between those
two.  The window therefore grows until its outer borders pass this test, and
the tokens outside are proven final.

A text is first split into the matches of the vocabulary's pattern, which are
encoded apart from each other.  A blank after anything else always starts a
match, so long texts are split stretch by stretch there.  Decoding concatenates
the bytes of stretches of tokens.

Defined cases: a null text is empty and has no tokens; null tokens decode to no
bytes; ids outside the vocabulary (special tokens) decode to nothing.  A text is
one row and must fit in memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from fundlens.llm.chat import PATTERN

LEAF_BYTES = 16
STRETCH = 1 << 16  # characters or tokens handled at a time
KNOWN_BYTES = 32  # longer matches are rare and not remembered
KNOWN_MATCHES = 1 << 19
NO_TOKEN = 1 << 40


class BytePairs:
    """One vocabulary: the bytes of each token and its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.settled = lru_cache(1 << 18)(self._settled)

    @classmethod
    def from_rank_file(cls, content: bytes) -> BytePairs:
        """Reads lines of a base64 token and its rank."""
        return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t})

    def merged(self, data: bytes) -> list[int]:
        """The encoding of a stretch without halving it: joins the pair of lowest
        rank, the leftmost first, until no pair is a token."""
        if len(data) > 4 * LEAF_BYTES:
            return self._merged_long(data)
        rank, ends = self.ranks.get, list(range(len(data) + 1))
        pairs = [rank(data[i : i + 2], NO_TOKEN) for i in range(len(data) - 1)]
        while pairs:
            least = min(pairs)
            if least == NO_TOKEN:
                break
            at = pairs.index(least)
            del ends[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = rank(data[ends[at] : ends[at + 2]], NO_TOKEN)
            if at:
                pairs[at - 1] = rank(data[ends[at - 1] : ends[at + 1]], NO_TOKEN)
        return [self.ranks[data[a:b]] for a, b in zip(ends, ends[1:])]

    def _merged_long(self, data: bytes) -> list[int]:
        """The same with the pairs in a heap, for windows that had to grow."""
        count, rank = len(data), self.ranks.get
        ends, before = list(range(1, count + 1)), list(range(-1, count - 1))
        waiting = [(r, i, i + 2) for i in range(count - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(waiting)

        def offer(start: int, stop: int) -> None:
            if (r := rank(data[start:stop])) is not None:
                heappush(waiting, (r, start, stop))

        while waiting:
            _, start, stop = heappop(waiting)
            middle = ends[start]
            if not middle or middle >= stop or ends[middle] != stop:
                continue  # one of the two was merged with another neighbour
            ends[start], ends[middle] = stop, 0
            if stop < count:
                before[stop] = start
                offer(start, ends[stop])
            if start:
                offer(before[start], stop)
        found, start = [], 0
        while start < count:
            found.append(self.ranks[data[start : ends[start]]])
            start = ends[start]
        return found

    def _settled(self, left: int, right: int) -> bool:
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches together."""
        before, after = 1, 1
        while True:
            around = [*left[-before:], *right[:after]]
            window = self.merged(b"".join(map(self.tokens.__getitem__, around)))
            open_left = before < len(left) and not self.settled(left[-before - 1], window[0])
            open_right = after < len(right) and not self.settled(window[-1], right[after])
            if not open_left and not open_right:
                return [*left[:-before], *window, *right[after:]]
            before = min(len(left), before << open_left)
            after = min(len(right), after << open_right)

    def encode_bytes(self, data: bytes) -> list[int]:
        """The encoding of one match of the pattern, by halves."""
        if len(data) <= LEAF_BYTES:
            return self.merged(data)
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``; long rows of tokens by halves."""
        if len(ids) > STRETCH:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        try:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        except KeyError:
            return b"".join(self.tokens.get(i, b"") for i in ids.tolist())


class _KnownMatches(dict):
    """Encodings of matches met before, as the bytes of 32-bit ids."""

    def __init__(self, coder: BytePairs):
        self.coder = coder

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        whole = self.coder.ranks.get(data)
        ids = np.array(self.coder.encode_bytes(data) if whole is None else [whole], dtype=np.int32).tobytes()
        if len(data) <= KNOWN_BYTES:
            if len(self) >= KNOWN_MATCHES:
                self.clear()
            self[match] = ids
        return ids


def _stretches(text: str, blank) -> Iterator[str]:
    """``text`` in pieces of about ``STRETCH`` characters that end where a match does."""
    start = 0
    while len(text) - start > STRETCH:
        cut = blank.search(text, start + STRETCH)
        if cut is None:
            break
        yield text[start : cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``tokens``, the ids of its column ``text``; ``ranks`` is the
    content of a rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        import regex

        known = _KnownMatches(BytePairs.from_rank_file(shared.value))
        matches, blank = regex.compile(pattern).findall, regex.compile(r"\S(?=\s)")
        for batch in batches:
            ids = [
                b"".join(b"".join(map(known.__getitem__, matches(part))) for part in _stretches(text.as_py() or "", blank))
                for text in batch.column(place)
            ]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], names=names)

    kept, place, names, schema = _with_field(docs, "text", StructField("tokens", ArrayType(IntegerType())))
    return kept.mapInArrow(run, schema)


def decode_tokens(rows: DataFrame, ranks: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that its column ``tokens`` stands for."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        coder = BytePairs.from_rank_file(shared.value)
        for batch in batches:
            column = batch.column(place)
            decoded = [coder.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else b"" for ids in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=names)

    kept, place, names, schema = _with_field(rows, "tokens", StructField("decoded", BinaryType()))
    return kept.mapInArrow(run, schema)


def _with_field(df: DataFrame, source: str, field: StructField) -> tuple[DataFrame, int, list[str], StructType]:
    """``df`` without an earlier column of the new field's name, the place of
    ``source`` in it, and names and schema with the field at the end."""
    kept = [f for f in df.schema.fields if f.name.lower() != field.name]
    names = [f.name for f in [*kept, field]]
    return df.select(*[F.col(f"`{f.name}`") for f in kept]), names.index(source), names, StructType([*kept, field])
