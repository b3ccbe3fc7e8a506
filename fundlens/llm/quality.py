"""Document quality from weak labels.

Eight heuristic labellers vote *good*, *bad* or nothing on every document.  No
true label is used: expectation-maximisation over the counts of all vote
patterns (at most 3 to the power of 8) estimates how each labeller votes on
good and on bad documents, and so how far to believe each pattern.  The
beliefs then label a bounded sample of texts, which trains a linear scorer
over hashed byte pairs and word repeats.  The scorer sees the text itself, so
it also judges documents on which the labellers abstain or disagree.

Defined cases: null and empty texts score 0 and are rejected; with no usable
document, or with documents of one kind only, the scorer follows the labellers'
prior belief; repeated rows are scored alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from fundlens.llm.components import stored
from fundlens.llm.sampling import labelled_sample, text_slice
from fundlens.llm.textscan import IS_LETTER, IS_UPPER, IS_WORD, Words, sums_by_row, text_slices, with_text_results

SAMPLE_ROWS = 1500
BUCKETS = 1 << 12
REJECT_BELOW = 0.5
SHORT_BYTES = 100

_BYTES = np.arange(256)
_MARKS = np.isin(_BYTES, np.frombuffer(b"#$%&*@^~=<>\\{}[]_+|", dtype=np.uint8))
_PUNCTUATION = ~IS_WORD & (_BYTES > 32)
_SHOUTS = np.isin(_BYTES, np.frombuffer(b"!?", dtype=np.uint8))
_STOPS = np.isin(_BYTES, np.frombuffer(b".!?:\n", dtype=np.uint8))

# labeller: votes good up to the first value, bad from the second.  The first
# six look for a defect; finding none says nothing, so they never vote good.
# Every defect is in view of two of them, which is what lets their agreement
# be told from their mistakes.
LABELLERS = {
    "marks per word": (-1.0, 0.3),
    "punctuation per byte": (-1.0, 0.09),
    "capitals per letter": (-1.0, 0.35),
    "shouts per word": (-1.0, 0.3),
    "repeats per word": (-1.0, 0.2),
    "repeats two words apart per word": (-1.0, 0.2),
    "words per sentence": (40.0, 300.0),
    "bytes per word": (12.0, 30.0),
}


def _signals(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    count = np.maximum(np.diff(words.rows), 1)
    letters = np.maximum(sums_by_row(IS_LETTER[data], offsets), 1)
    per_byte = lambda table: sums_by_row(table[data], offsets)
    repeats = lambda distance: sums_by_row(_repeats(words, distance), words.rows) / count
    return np.stack([
        per_byte(_MARKS) / count, per_byte(_PUNCTUATION) / np.maximum(np.diff(offsets), 1), per_byte(IS_UPPER) / letters,
        per_byte(_SHOUTS) / count, repeats(1), repeats(2), count / (per_byte(_STOPS) + 1), np.diff(offsets) / count,
    ])


def _repeats(words: Words, distance: int = 1) -> np.ndarray:
    """Marks the words equal to the one ``distance`` before, within a row."""
    same = np.zeros(len(words), dtype=bool)
    same[distance:] = words.hashes[distance:] == words.hashes[:-distance]
    for step in range(distance):
        begins = words.rows[:-1] + step
        same[begins[begins < np.minimum(words.rows[1:], len(words))]] = False
    return same


def weak_votes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``votes``: one of ``+``, ``-`` and ``.`` per labeller;
    null for texts without words."""
    good, bad = (np.array(x)[:, None] for x in zip(*LABELLERS.values()))

    def compute(column: pa.Array) -> list[pa.Array]:
        votes = []
        for _, _, data, offsets in text_slices(column):
            words = Words(data, offsets)
            signals = _signals(data, offsets, words)
            marks = np.where(signals >= bad, "-", np.where(signals <= good, "+", "."))
            votes += ["".join(v) if n else None for v, n in zip(marks.T, np.diff(words.rows))]
        return [pa.array(votes, pa.string())]

    return with_text_results(docs, compute, [StructField("votes", StringType())])


def believe(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each vote pattern marks a good document.

    Labellers are taken as independent given the document's kind.  The start
    trusts every bad vote, so *good* keeps its meaning; a labeller that often
    votes bad where all others vote good then loses that trust."""
    patterns = sorted(counts)
    votes = np.array([[".-+".index(v) for v in p] for p in patterns])
    weight = np.array([counts[p] for p in patterns], dtype=float)
    belief = np.where((votes == 1).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(patterns)))
        for kind, share in enumerate((1 - belief, belief)):
            mass = weight * share
            log[kind] = np.log((mass.sum() + 1) / (weight.sum() + 2))
            for labeller in range(votes.shape[1]):
                table = np.bincount(votes[:, labeller], mass, minlength=3) + 0.5
                log[kind] += np.log(table / table.sum())[votes[:, labeller]]
        belief = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(patterns, belief.tolist()))


def _by_columns(measure, x: np.ndarray, parts: int = 32) -> np.ndarray:
    """``measure`` of each column, taken of a part of them at a time: numpy copies
    what it measures."""
    return np.concatenate([measure(part, axis=0) for part in np.array_split(x, parts, axis=1)])


class HashedScorer:
    """A linear model over the shares of hashed byte pairs and word repeats."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets, self.weights = buckets, np.zeros(buckets + 1, dtype=np.float32)
        self.middle, self.bias = 0.0, 3.0  # without a fit, texts are taken as good

    def _pairs(self, data: np.ndarray) -> np.ndarray:
        """The bucket of each byte with the one after it."""
        left, right = data.astype(np.uint32), np.append(data[1:], 0).astype(np.uint32)
        return ((left * 256 + right) * np.uint32(2654435761)) >> np.uint32(32 - self.buckets.bit_length() + 1)

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words, pairs = Words(data, offsets), self._pairs(data)
        out = np.empty((len(offsets) - 1, self.buckets + 1), dtype=np.float32)
        for row in range(len(out)):
            own = pairs[offsets[row] : offsets[row + 1]]
            out[row, :-1] = np.bincount(own, minlength=self.buckets) / max(len(own), 1)
        out[:, -1] = sums_by_row(_repeats(words), words.rows) / np.maximum(np.diff(words.rows), 1)
        return out

    def fit(
        self, features: np.ndarray, target: np.ndarray, good_share: float = 0.5, steps: int = 300, decay: float = 1e-4
    ) -> HashedScorer:
        """``good_share`` is the share of good texts among all, where
        ``target`` may hold good and bad in another proportion.  ``features``
        are scaled in place.  Texts that are all alike teach only that share."""
        odds = lambda share: np.log((share + 1e-3) / (1 - share + 1e-3))
        if all(np.array_equal(row, features[0]) for row in features):
            self.weights[:], self.middle, self.bias = 0, 0.0, float(odds(good_share))
            return self
        scale = 1 / (_by_columns(np.std, features) + 1e-3)
        scale[-1] *= 10  # repeats are one column beside thousands of byte pairs
        x = np.multiply(features, scale, out=features)
        middle = x.mean(axis=0)
        w, b = np.zeros(x.shape[1], dtype=np.float32), 0.0
        rate = 8 / max(float(_by_columns(np.var, x).sum()), 1e-6)
        for _ in range(steps):
            gap = 1 / (1 + np.exp(-np.clip((x @ w - middle @ w) + b, -50, 50))) - target
            w -= rate * ((gap @ x - gap.sum() * middle) / len(x) + decay * w)
            b -= gap.mean()
        self.weights, self.middle, self.bias = (w * scale).astype(np.float32), float(middle @ w), float(b)
        self.bias += float(odds(good_share) - odds(target.mean()))
        return self

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words = Words(data, offsets)
        total = sums_by_row(self.weights[self._pairs(data)], offsets) / np.maximum(np.diff(offsets), 1)
        repeats = sums_by_row(_repeats(words), words.rows) / np.maximum(np.diff(words.rows), 1)
        total += self.weights[-1] * repeats - self.middle
        size = np.diff(offsets)
        total = total * size / (size + SHORT_BYTES) + self.bias  # a short text says little about itself
        return np.where(np.diff(words.rows) > 0, 1 / (1 + np.exp(-np.clip(total, -50, 50))), 0.0)


def fit_quality(docs: DataFrame, rows: int = SAMPLE_ROWS) -> HashedScorer:
    """A scorer trained on the labellers' beliefs; ``rows`` bounds how many
    texts of either kind it is fitted on."""
    spark = docs.sparkSession
    votes = stored(weak_votes(docs.select("doc_id", "text")).select("doc_id", "votes"), "quality")
    counts = {r["votes"]: r["n"] for r in votes.where("votes is not null").groupBy("votes").agg(F.count("*").alias("n")).collect()}
    scorer = HashedScorer()
    if not counts:
        return scorer
    beliefs_of = believe(counts)
    beliefs = spark.createDataFrame([(p, b, b >= 0.5) for p, b in beliefs_of.items()], "votes string, belief double, good boolean")
    judged = votes.join(F.broadcast(beliefs), "votes")
    shares = judged.groupBy("good").agg((F.lit(2.0 * rows) / F.count("*")).alias("share"))
    place = F.abs(F.xxhash64("doc_id", F.lit("quality")) % 1_000_000) / 1_000_000.0
    chosen = judged.join(F.broadcast(shares), "good").where(place < F.col("share")).select("doc_id", "belief", "good").distinct()
    texts = labelled_sample(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "good", rows)
    target = []

    def rows_of_features():
        for text, belief in texts.select(text_slice(), "belief").toLocalIterator():
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            target.append(belief)
            yield scorer.features(data, np.array([0, len(data)]))[0]

    features = np.fromiter(rows_of_features(), dtype=(np.float32, scorer.buckets + 1))
    if not target:
        return scorer
    good_share = sum(n * b for n, b in zip(counts.values(), map(beliefs_of.get, counts))) / sum(counts.values())
    return scorer.fit(features, np.array(target, dtype=np.float32), good_share)


def score_quality(docs: DataFrame, scorer: HashedScorer, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [shared.value.scores(data, offsets) for _, _, data, offsets in text_slices(column)]
        scores = np.concatenate(parts) if parts else np.empty(0)
        return [pa.array(scores, pa.float64()), pa.array(scores >= max(reject_below, 1e-12), pa.bool_())]

    return with_text_results(docs, compute, [StructField("quality", DoubleType()), StructField("accepted", BooleanType())])
