"""Language of a text by prediction by partial matching over bytes.

For every language a context tree holds how often each byte followed the up to
``ORDER`` bytes before it.  A byte that never followed the longest context is
priced by an escape to the next shorter one.  Under these frozen counts each
language gives a text an exact code length in bits; the shortest wins.

The trees of all languages share their nodes, so one walk over a text prices
it under every language: at each byte the walk looks up the nodes of the
strings of 1 to ``ORDER + 1`` bytes that end there.

The trees are fitted on a bounded sample (``SAMPLE_ROWS`` texts a language).
Defined cases: a null text, one without any letter, or a fit without labelled
texts gives ``und`` with score 0; equal code lengths go to the language first
in alphabetical order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from fundlens.llm.sampling import labelled_sample, text_slice
from fundlens.llm.textscan import IS_LETTER, LOWER, sums_by_row, text_slices, with_text_results

ORDER = 3
SAMPLE_ROWS = 300
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTER = IS_LETTER & (np.arange(256) < 128)


class ContextTrees:
    """Byte context trees of several languages over shared nodes."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        self.languages = sorted(texts)
        self.order = order
        streams = [np.frombuffer("\n".join(texts[x]).encode(), dtype=np.uint8) for x in self.languages]
        seen = np.unique(np.concatenate([LOWER[s] for s in streams]))
        self.symbol = np.zeros(256, dtype=np.int32)  # 0: a byte that no sample holds
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.symbol = self.symbol[LOWER]
        width = len(seen) + 1
        # nodes: 0 is absent, 1 the root; a node's string ends with the newest byte
        self.child = np.zeros((2, width), dtype=np.int32)
        cost = np.zeros((2, len(streams)), dtype=np.float32)
        self.escape = np.zeros((2, len(streams)), dtype=np.float32)
        symbols = [self.symbol[s] for s in streams]
        parents = [np.ones(len(s), dtype=np.int64) for s in symbols]
        shorter = [np.zeros(len(s), dtype=np.int64) for s in symbols]
        for _ in range(order + 1):
            keys = [p * width + s for p, s in zip(parents, symbols)]
            known = np.unique(np.concatenate(keys))
            known = known[known >= width]
            first = len(cost)
            counts = np.zeros((len(known), len(streams)))
            back = np.zeros(len(known), dtype=np.int64)
            nodes = []
            for language, (key, short) in enumerate(zip(keys, shorter)):
                live = key >= width
                place = np.searchsorted(known, key[live])
                counts[:, language] = np.bincount(place, minlength=len(known))
                back[place] = short[live]
                node = np.zeros(len(key), dtype=np.int64)
                node[live] = place + first
                nodes.append(node)
            parent = known // width
            self.child[parent, known % width] = np.arange(first, first + len(known))
            total, kinds = np.zeros((len(cost), len(streams))), np.zeros((len(cost), len(streams)))
            np.add.at(total, parent, counts)
            np.add.at(kinds, parent, counts > 0)
            out = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / out), 0)
            self.escape = np.maximum(self.escape, escape.astype(np.float32))
            seen_cost = -np.log2(np.maximum(counts, 1) / out[parent])
            lower = np.where(back[:, None] > 0, cost[back], 8.0)
            cost = np.vstack([cost, np.where(counts > 0, seen_cost, escape[parent] + lower).astype(np.float32)])
            self.child = np.vstack([self.child, np.zeros((len(known), width), dtype=np.int32)])
            self.escape = np.vstack([self.escape, np.zeros((len(known), len(streams)), dtype=np.float32)])
            parents = [np.concatenate([[0], n[:-1]]) for n in nodes]
            shorter = nodes
        self.cost = cost
        self.child = self.child[:first]  # strings of full length are never extended
        self.escape = self.escape[:first]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each row under each language."""
        symbols = self.symbol[data]
        begins = offsets[:-1][np.diff(offsets) > 0]
        context = np.ones(len(data), dtype=np.int32)
        best = np.zeros(len(data), dtype=np.int32)
        bits = np.zeros((len(offsets) - 1, len(self.languages)))
        missed = []
        for _ in range(self.order + 1):
            node = self.child[context, symbols]
            gone = np.flatnonzero((node == 0) & (context > 0))
            missed.append((gone, context[gone]))
            np.copyto(best, node, where=node > 0)
            context = np.empty_like(node)
            context[1:] = node[:-1]
            context[begins] = 0
        price = self.cost[best]
        price[best == 0] = 8.0
        bits += sums_by_row(price, offsets)
        for at, escaped in missed:
            if len(at):
                bits += sums_by_row(self.escape[escaped], np.searchsorted(at, offsets))
        return bits


def fit_language_trees(docs: DataFrame, rows: int = SAMPLE_ROWS, order: int = ORDER) -> ContextTrees | None:
    """Trees from a bounded sample of ``docs`` for each non-null ``lang``."""
    texts: dict[str, list[str]] = {}
    for lang, text in labelled_sample(docs, "lang", rows).select("lang", text_slice()).toLocalIterator():
        texts.setdefault(lang, []).append(text)
    return ContextTrees(texts, order) if texts else None


def predict_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of belief
    when every language is equally likely beforehand."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(column: pa.Array) -> list[pa.Array]:
        model, names, scores = shared.value, [], []
        for first, last, data, offsets in text_slices(column):
            letters = sums_by_row(_ASCII_LETTER[data], offsets) > 0
            for row in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[row] = bool(_LETTER.search(data[offsets[row] : offsets[row + 1]].tobytes().decode()))
            if model is None or not letters.any():
                names += [UNDETERMINED] * (last - first)
                scores += [0.0] * (last - first)
                continue
            bits = model.code_lengths(data, offsets)
            best = bits.argmin(axis=1)
            belief = 1 / np.exp2(np.minimum(bits.min(axis=1)[:, None] - bits, 0)).sum(axis=1)
            names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            scores += np.where(letters, belief, 0.0).tolist()
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_text_results(docs, compute, [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
