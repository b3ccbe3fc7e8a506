"""Conversations as token sequences with a loss mask.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``.  The three marks are
reserved ids behind the vocabulary, spliced in as ids; roles and texts are
encoded apart from them and from each other, so no text can produce a mark and
no token spans a border.  Control strings that occur in a text are escaped by
backslashes before encoding, so the written form can be read back as well.
The loss mask covers the texts of the ``learned`` role and nothing else; it is
derived from segment borders by a prefix sum.

Defined cases: a null text or role is empty; turns with equal ``turn`` follow
in order of role and text; repeated rows are turns of their own.  A
conversation is one training example and so one row: it must fit in memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
TURN, TEXT, END = range(3)
# splits text before byte-pair merging, as the public byte-level vocabularies expect
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without anything that reads as a mark."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatTemplate:
    """Encodes and reads back conversations with one byte-level vocabulary,
    given as the lines of a rank file (base64 token, rank)."""

    def __init__(self, ranks: bytes, learned: str = "assistant"):
        self.ranks, self.learned, self._coder = ranks, learned, None

    def __getstate__(self):
        return {**self.__dict__, "_coder": None}

    @property
    def coder(self):
        if self._coder is None:
            import tiktoken

            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.ranks.splitlines()) if t}
            self._coder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.first_mark = max(ranks.values()) + 1
        return self._coder

    def encode(self, turns: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of ``(role, text)`` turns."""
        coder, segments, weights = self.coder, [], []
        for role, text in turns:
            for segment, weight in (
                ([self.first_mark + TURN], 0), (coder.encode_ordinary(escape(role)), 0), ([self.first_mark + TEXT], 0),
                (coder.encode_ordinary(escape(text)), int(role == self.learned)), ([self.first_mark + END], 0),
            ):
                segments.append(segment)
                weights.append(weight)
        ends = np.cumsum([len(s) for s in segments])
        change = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, dtype=np.int8)
        for end, segment, weight in zip(ends, segments, weights):
            change[end - len(segment)] += weight
            change[end] -= weight
        return np.concatenate([np.asarray(s, dtype=np.int32) for s in segments] or [np.empty(0, np.int32)]), np.cumsum(change[:-1], dtype=np.int8)

    def decode(self, tokens: np.ndarray) -> str:
        """The written form, marks included."""
        coder, out, tokens = self.coder, [], np.asarray(tokens)
        marks = np.flatnonzero(tokens >= self.first_mark)
        start = 0
        for at in marks.tolist():
            out += [coder.decode(tokens[start:at].tolist()), MARKS[tokens[at] - self.first_mark]]
            start = at + 1
        return "".join([*out, coder.decode(tokens[start:].tolist())])

    def turns(self, tokens: np.ndarray) -> list[tuple[str, str]]:
        """The turns, read back from the ids alone."""
        written, found = self.decode(tokens), []
        for turn in written.split(MARKS[TURN])[1:]:
            role, text = turn.removesuffix(MARKS[END]).split(MARKS[TEXT])
            found.append((unescape(role), unescape(text)))
        return found

    def learned_text(self, tokens: np.ndarray, mask: np.ndarray) -> str:
        """Everything under the loss mask, unescaped."""
        return unescape(self.decode(np.asarray(tokens)[np.asarray(mask) == 1]))


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A vocabulary's rank file, read once by Spark from any store it reaches."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def format_conversations(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """``(conv_id, tokens, loss_mask)``, one row per conversation, from rows
    with ``conv_id``, ``turn``, ``role`` and ``text``."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    shared = rows.sparkSession.sparkContext.broadcast(template)

    def run(batches):
        for batch in batches:
            coded = [shared.value.encode((t["role"], t["text"]) for t in turns.as_py()) for turns in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in coded], pa.list_(pa.int32())), pa.array([m for _, m in coded], pa.list_(pa.int8()))],
                names=["conv_id", "tokens", "loss_mask"],
            )

    return whole.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, tokens array<int>, loss_mask array<tinyint>")


def read_back(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """``(conv_id, turns, learned_text, formatted_chars)`` from token ids and
    masks: what a trainer would see, for checking a formatted table."""
    shared = formatted.sparkSession.sparkContext.broadcast(template)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches):
        for batch in batches:
            turns, learned, sizes = [], [], []
            for tokens, mask in zip(batch.column(1), batch.column(2)):
                tokens, mask = np.array(tokens.as_py(), dtype=np.int64), np.array(mask.as_py(), dtype=np.int64)
                turns.append([{"role": r, "text": t} for r, t in shared.value.turns(tokens)])
                learned.append(shared.value.learned_text(tokens, mask))
                sizes.append(len(shared.value.decode(tokens)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(sizes, pa.int64())],
                names=["conv_id", "turns", "learned_text", "formatted_chars"],
            )

    schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, learned_text string, formatted_chars long"
    return formatted.select("conv_id", "tokens", "loss_mask").mapInArrow(run, schema)
