"""Toxic documents by a weighted finite-state grammar over clauses.

Words are tagged as insult, threat, target, negation or reported speech.  Small
machines read a clause's tags side by side: one tracks whether a negation is in
scope, one whether the clause reports someone else's words, one whether it
names a person.  Their joint state decides as what kind of clause an insult or
a threat counts, and each kind has its own weight.

The lexicon starts with common words and grows from labelled texts: a word, or
the beginning of several words, becomes an insult when it stands in many
different surroundings in toxic texts and hardly any in others.  Counting
surroundings, not uses, keeps the rare words of copied texts out.  Terms and
clause weights are fitted on a bounded sample (``SAMPLE_ROWS`` texts a label).
How easily a term is taken (``CHANCE_TERMS``) is a setting to choose with
:func:`cross_validated_loss`, which needs learning texts only.

Defined cases: null and empty texts have no clause and get the score of a text
without matches; without labelled texts the starting lexicon and weights hold.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from fundlens.llm.sampling import labelled_sample, text_slice
from fundlens.llm.textscan import Words, mix, text_slices, with_text_results, word_hash

SAMPLE_ROWS = 3000
CHANCE_TERMS = 100.0  # terms that chance alone may add to the lexicon
PREFIXES = (4, 5, 6)
INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 3, 4, 5

# starting lexicon in English, German, French and Spanish
LEXICON = {
    INSULT: "idiot idiots moron fool stupid dumb loser scum vermin bastard bitch trottel dummkopf arschloch "
    "abschaum connard imbécile salaud idiota imbécil estúpido basura",
    THREAT: "kill murder strangle stab umbringen ermorden tuer égorger matar asesinar",
    TARGET: "you your he she they them du ihr euch dich vous toi tu ils usted ustedes ellos",
    NEGATION: "not never nobody isn aren nicht kein keine niemals jamais nunca tampoco",
    REPORT: "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SEED_WEIGHT = 3.0
NEGATION_REACH = 3

_CLAUSE_END = np.isin(np.arange(256), np.frombuffer(b".!?;:\n", dtype=np.uint8))


def negation_machine(state: int, tag: int) -> int:
    """Words left in the scope of the last negation."""
    return NEGATION_REACH + 1 if tag == NEGATION else max(state - 1, 0)


def report_machine(state: int, tag: int) -> int:
    """1 from a verb of saying to the end of the clause."""
    return 1 if tag == REPORT else state


def target_machine(state: int, tag: int) -> int:
    """1 once the clause has named a person."""
    return 1 if tag == TARGET else state


MACHINES = (negation_machine, report_machine, target_machine)
KINDS = 16  # insult or threat x negated x reported x targeted
START_WEIGHTS = np.array([
    (1.2 if kind & 1 else 1.0) * (0.3 if kind & 2 else 1.0) * (0.3 if kind & 4 else 1.0) for kind in range(KINDS)
])


def clause_kinds(tags: list[int]) -> list[tuple[int, int]]:
    """``(place, kind)`` of each insult and threat in one clause: the machines
    step together through its tags."""
    states, found = [0] * len(MACHINES), []
    for place, tag in enumerate(tags):
        states = [machine(state, tag) for machine, state in zip(MACHINES, states)]
        if tag in (INSULT, THREAT):
            negated, reported, targeted = (s > 0 for s in states)
            found.append((place, 8 * (tag == THREAT) + 4 * reported + 2 * negated + targeted))
    return found


class ToxicityGrammar:
    """Tagged terms with weights, and the weight of each kind of clause."""

    def __init__(self, chance_terms: float = CHANCE_TERMS):
        self.chance_terms = chance_terms
        self.words: dict[int, tuple[int, float]] = {}
        self.prefixes: dict[int, dict[int, float]] = {n: {} for n in PREFIXES}
        self.kinds, self.bias = START_WEIGHTS.copy(), -4.0
        for tag, listed in LEXICON.items():
            for word in listed.split():
                self.words[word_hash(word)] = (tag, SEED_WEIGHT)
        self._index()

    def _index(self) -> None:
        self._known = np.array(sorted(self.words), dtype=np.uint64)
        self._tags = np.array([self.words[int(h)][0] for h in self._known])
        self._weights = np.array([self.words[int(h)][1] for h in self._known])
        self._starts = {
            n: (np.array(sorted(t), dtype=np.uint64), np.array([t[h] for h in sorted(t)])) for n, t in self.prefixes.items() if t
        }

    def tag(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tag and weight of each word; begun insults count where no word does."""
        place = np.minimum(np.searchsorted(self._known, words.hashes), len(self._known) - 1)
        hit = self._known[place] == words.hashes
        tags, weights = np.where(hit, self._tags[place], 0), np.where(hit, self._weights[place], 0.0)
        for n, (known, weight) in self._starts.items():
            place = np.minimum(np.searchsorted(known, words.prefixes[n]), len(known) - 1)
            begun = (known[place] == words.prefixes[n]) & (tags == 0)
            tags[begun], weights[begun] = INSULT, weight[place[begun]]
        return tags, weights

    def clause_sums(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row, the summed term weights of each kind of matched clause."""
        words = Words(data, offsets, tuple(self._starts))
        out = np.zeros((len(offsets) - 1, KINDS))
        if not len(words):
            return out
        tags, weights = self.tag(words)
        found = np.flatnonzero((tags == INSULT) | (tags == THREAT))
        if not len(found):
            return out
        row = words.row_of_word()
        ends = np.cumsum(_CLAUSE_END[data])[words.starts]
        clause = np.cumsum(np.concatenate([[0], (np.diff(ends) > 0) | (np.diff(row) > 0)]))
        for number in np.unique(clause[found]):
            first, last = np.searchsorted(clause, [number, number + 1])
            for place, kind in clause_kinds(tags[first:last].tolist()):
                out[row[first], kind] += weights[first + place]
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = self.clause_sums(data, offsets) @ self.kinds + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def learn(self, texts: list[tuple[str, int]]) -> ToxicityGrammar:
        """Learns terms, then clause weights, from ``(text, toxic)`` pairs."""
        slices = []
        for toxic in (0, 1):
            column = pa.array([t for t, y in texts if (y == 1) == bool(toxic)], pa.string())
            slices += [(toxic, data, offsets) for _, _, data, offsets in text_slices(column)]
        if {toxic for toxic, _, _ in slices} == {0, 1}:
            self._learn_terms(slices)
            self._learn_kinds(slices)
        return self

    def _learn_terms(self, slices) -> None:
        seen = {n: ([], []) for n in (0, *PREFIXES)}
        for toxic, data, offsets in slices:
            words = Words(data, offsets, PREFIXES)
            around = mix(np.append(0, words.hashes[:-1]).astype(np.uint64)) + np.append(words.hashes[1:], 0).astype(np.uint64)
            for n, parts in seen.items():
                term = words.prefixes[n] if n else words.hashes
                parts[toxic].append(_uses(term, around))
        for n, (clean, toxic) in seen.items():
            clean, toxic = (_surroundings(parts) for parts in (clean, toxic))
            share = toxic[1].sum() / max(toxic[1].sum() + clean[1].sum(), 1)
            # enough surroundings that chance alone would make about `chance_terms` terms of the whole vocabulary
            least = math.log(self.chance_terms / (len(toxic[0]) + len(clean[0]) + 1)) / math.log(min(max(share, 1e-3), 0.95))
            place = np.minimum(np.searchsorted(clean[0], toxic[0]), max(len(clean[0]) - 1, 0))
            other = np.where(clean[0][place] == toxic[0], clean[1][place], 0) if len(clean[0]) else np.zeros(len(toxic[0]))
            odds = np.log((toxic[1] + 0.5) / (other + 0.5) * (1 - share) / share)
            chosen = (toxic[1] >= max(least, 4)) & (other <= 0.02 * toxic[1]) & (toxic[0] != 0)
            for term, weight in zip(toxic[0][chosen].tolist(), odds[chosen].tolist()):
                if n:
                    self.prefixes[n][term] = weight
                else:
                    self.words[term] = (self.words[term][0] if self.words.get(term, (0,))[0] == THREAT else INSULT, weight)
            if not n:  # a listed insult or threat that other texts use freely loses its weight
                for term, (tag, _) in list(self.words.items()):
                    at = int(np.searchsorted(clean[0], np.uint64(term)))
                    if tag in (INSULT, THREAT) and at < len(clean[0]) and clean[0][at] == term and clean[1][at] >= 3:
                        in_toxic = int(toxic[1][toxic[0] == term].sum())
                        if in_toxic * (1 - share) < 4 * clean[1][at] * share:
                            del self.words[term]
        self._index()

    def _learn_kinds(self, slices) -> None:
        """Logistic regression on the clause sums, drawn to the start weights."""
        sums = np.vstack([self.clause_sums(data, offsets) for _, data, offsets in slices])
        target = np.concatenate([np.full(len(offsets) - 1, toxic) for toxic, _, offsets in slices])
        x = np.hstack([np.minimum(sums, 20), np.ones((len(sums), 1))])
        prior = np.append(START_WEIGHTS, -4.0)
        pull = np.append(np.full(KINDS, 1.0), 0.01)
        w = prior.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - target) + pull * (w - prior)
            curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
            w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.kinds, self.bias = np.maximum(w[:-1], 0), float(w[-1])


def cross_validated_loss(texts: list[tuple[str, int]], chance_terms: float, folds: int = 5) -> float:
    """Mean log loss of ``(text, toxic)`` pairs, each scored by a grammar that
    learned from the other folds.  Both labels weigh the same; equal texts share
    a fold."""
    fold = [crc32(text.encode("utf-8", "replace")) % folds for text, _ in texts]
    losses: dict[int, list[float]] = {0: [], 1: []}
    for left_out in range(folds):
        grammar = ToxicityGrammar(chance_terms).learn([pair for pair, f in zip(texts, fold) if f != left_out])
        for toxic, found in losses.items():
            column = pa.array([t for (t, y), f in zip(texts, fold) if f == left_out and y == toxic], pa.string())
            for _, _, data, offsets in text_slices(column):
                score = grammar.scores(data, offsets)
                found += (-np.log(np.maximum(score if toxic else 1 - score, 1e-9))).tolist()
    return float(np.mean([np.mean(found) for found in losses.values() if found])) if texts else 0.0


def _uses(term: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Distinct (term, surroundings) pairs, sorted."""
    pairs = np.empty(len(term), dtype=[("term", np.uint64), ("around", np.uint64)])
    pairs["term"], pairs["around"] = term, around
    order = np.lexsort((around, term))
    pairs = pairs[order]
    return pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs


def _surroundings(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each term with the number of its different surroundings."""
    pairs = np.concatenate(parts)
    return np.unique(_uses(pairs["term"], pairs["around"])["term"], return_counts=True)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[str, int]]:
    """A bounded sample of the ``docs`` that ``labels`` (``doc_id``, ``toxic``)
    marks, as ``(text, toxic)``.  It is drawn from ids and lengths; only then do
    its few ids fetch their texts."""
    marked = docs.select("doc_id", F.length("text").alias("chars")).join(labels.select("doc_id", "toxic"), "doc_id")
    chosen = labelled_sample(marked, "toxic", rows, chars="chars").select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(text_slice().alias("text"), "toxic").distinct()
    return [(r["text"], r["toxic"]) for r in sample.toLocalIterator()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityGrammar:
    """A grammar fitted on :func:`labelled_texts`."""
    return ToxicityGrammar().learn(labelled_texts(docs, labels, rows))


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``docs`` with ``score``: how likely the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [shared.value.scores(data, offsets) for _, _, data, offsets in text_slices(column)]
        return [pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())]

    return with_text_results(docs, compute, [StructField("score", DoubleType())])
