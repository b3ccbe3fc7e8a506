"""Benchmark passages in training documents.

The benchmark items become one generalised suffix automaton over words.  The
words of each document stream through it, which gives at every word the
length of the longest passage of any item that ends there.  A word is *hit*
when it lies inside an occurrence of a window: ``window`` consecutive words of
an item, or a whole item that is shorter.

The automaton is sent to the tasks, so its size is bounded: items are packed
into automata of at most ``max_words`` words, and a benchmark that needs
several is matched by one pass over the documents for each.

Defined cases: null and empty texts have no words and are never contaminated;
items without words are ignored; repeated items count once per ``item_id``;
repeated documents are judged row by row; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fundlens.llm.textscan import Words, grams, text_slices, with_text_results
from fundlens.session import run_dir

WINDOW = 13
MAX_AUTOMATON_WORDS = 400_000


class PassageAutomaton:
    """A suffix automaton of word sequences that knows which items hold each
    window."""

    def __init__(self, window: int):
        self.window = window
        self.items: list[str] = []
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.whole: dict[int, set[tuple[int, int]]] = {}
        self.windows: dict[int, set[int]] = {}
        self.shortest = window
        self._sequences: list[tuple[int, list[int]]] = []

    def add(self, item: str, words: list[int]) -> None:
        self.items.append(item)
        self._sequences.append((len(self.items) - 1, words))
        self.shortest = min(self.shortest, len(words))
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(edges)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of exactly ``parent``'s longest passage plus ``word``."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def finish(self) -> PassageAutomaton:
        """Notes the items of every window; call once after the last item."""
        for item, words in self._sequences:
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= self.window:
                    self.windows.setdefault(self._cut(state, self.window), set()).add(item)
            if len(words) < self.window:
                self.whole.setdefault(self._cut(state, len(words)), set()).add((len(words), item))
        self._sequences = []
        return self

    def _cut(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of ``state``'s passages."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        state = self.next[state].get(word, -1)
        return (0, 0) if state < 0 else (state, length + 1)

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """``(end, length, items)`` of the windows that end at each word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            if length >= self.window:
                yield end, self.window, self.windows[self._cut(state, self.window)]
            below = state if self.whole else 0
            while below:
                for size, item in self.whole.get(below, ()):
                    if size <= length:
                        yield end, size, {item}
                below = self.link[below]


class PassageMatcher:
    """An automaton with a quick test for the word runs worth streaming: every
    few-word gram of a window must be a gram of some item."""

    def __init__(self, automaton: PassageAutomaton, known: np.ndarray, gram: int):
        self.automaton, self.known, self.gram = automaton, known, gram
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """``(row, first word, last word + 1)`` of runs that may hold a window."""
        found, rows = grams(words, self.gram)
        maybe = np.flatnonzero(self.filter[(found & np.uint64(0xFFFFF)).astype(np.int64)])
        if not len(maybe) or not len(self.known):
            return
        place = np.minimum(np.searchsorted(self.known, found[maybe]), len(self.known) - 1)
        at = maybe[self.known[place] == found[maybe]]
        if not len(at):
            return
        row = np.searchsorted(rows, at, "right") - 1
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(row) != 0)) + 1
        least = self.automaton.shortest - self.gram + 1
        for first, last in zip(np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]])):
            if last - first >= least:
                r = int(row[first])
                start = int(at[first] - rows[r] + words.rows[r])
                yield r, start, start + int(last - first) + self.gram - 1

    def scan(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per row: its word count, the hit word ranges (merged, in order) and
        the items that have a window in it."""
        for first, last, data, offsets in text_slices(column):
            words = Words(data, offsets)
            ranges: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set[int]] = {}
            for row, start, stop in self.candidates(words):
                base = int(words.rows[row])
                for end, size, found in self.automaton.matches(words.hashes[start:stop].tolist()):
                    ranges.setdefault(row, []).append((start - base + end - size, start - base + end))
                    items.setdefault(row, set()).update(found)
            for row, count in enumerate(np.diff(words.rows).tolist()):
                names = [self.automaton.items[i] for i in items.get(row, ())]
                yield count, merged(ranges.get(row, [])), names


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def passage_matchers(
    benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_AUTOMATON_WORDS, item: str = "item_id"
) -> Iterator[PassageMatcher]:
    """Matchers that together hold every benchmark item, each within
    ``max_words`` words (a longer item gets one of its own)."""
    held: list[tuple[str, Words]] = []
    size = 0
    rows = benchmark.select(F.col(item).cast("string"), F.col("text")).where("text is not null")
    for name, text in rows.toLocalIterator():
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        words = Words(data, np.array([0, len(data)]))
        if held and size + len(words) > max_words:
            yield _matcher(held, window)
            held, size = [], 0
        if len(words):
            held.append((name or "", words))
            size += len(words)
    if held:
        yield _matcher(held, window)


def _matcher(held: list[tuple[str, Words]], window: int) -> PassageMatcher:
    automaton = PassageAutomaton(window)
    for name, words in held:
        automaton.add(name, words.hashes.tolist())
    gram = min(3, automaton.shortest)
    known = np.unique(np.concatenate([grams(words, gram)[0] for _, words in held]))
    return PassageMatcher(automaton.finish(), known, gram)


RESULT = [
    StructField("n_words", LongType()),
    StructField("hit_ranges", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("hit_items", ArrayType(StringType())),
]


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_AUTOMATON_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_ranges`` (word positions from 0, end
    exclusive) and ``hit_items`` (ids as strings, sorted)."""
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in {f.name for f in RESULT}]
    marked, passes = None, 0
    for matcher in passage_matchers(benchmark, window, max_words):
        if passes:
            folder = run_dir(spark, "benchmark_passages")
            marked.write.parquet(folder)
            earlier = spark.read.parquet(folder).withColumnsRenamed({"hit_ranges": "_ranges", "hit_items": "_items"})
            marked = _one_pass(earlier, matcher).select(
                *columns, "n_words", F.concat("_ranges", "hit_ranges").alias("hit_ranges"),
                F.array_sort(F.array_union("_items", "hit_items")).alias("hit_items"),
            )
        else:
            marked = _one_pass(docs.select(*columns), matcher)
        passes += 1
    if not passes:
        return _one_pass(docs.select(*columns), PassageMatcher(PassageAutomaton(window), np.empty(0, np.uint64), 1))
    return marked.withColumn("hit_ranges", _merged_ranges()) if passes > 1 else marked


def _merged_ranges() -> Column:
    """The ranges of several passes, joined where they overlap or touch."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, r: F.concat(
        F.slice(done, F.lit(1), F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], r["end"]).alias("end"))),
    )
    return F.aggregate(
        F.array_sort("hit_ranges"),
        F.filter("hit_ranges", lambda r: F.lit(False)),
        lambda done, r: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= r["start"]), joined(done, r))
        .otherwise(F.concat(done, F.array(r))),
    )


def _one_pass(docs: DataFrame, matcher: PassageMatcher) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(matcher)

    def compute(column: pa.Array) -> list[pa.Array]:
        found = list(shared.value.scan(column))
        ranges = [[{"start": s, "end": e} for s, e in r] for _, r, _ in found]
        return [
            pa.array([n for n, _, _ in found], pa.int64()),
            pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(set(items)) for _, _, items in found], pa.list_(pa.string())),
        ]

    return with_text_results(docs, compute, RESULT)


def hit_words() -> Column:
    """How many words lie inside the hit ranges."""
    return F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])


def is_contaminated(n_hit: Column, n_words: Column, least_share: float = 0.05) -> Column:
    """True where hit words make up at least ``least_share`` of the text."""
    return (n_hit > 0) & (n_hit * F.lit(round(1 / least_share)) >= n_words)


def without_passages(docs: DataFrame, ranges: str = "hit_ranges") -> DataFrame:
    """``docs`` whose texts have the words of the hit ranges cut out, from the
    first hit word to the last of each range; other texts stay as they are."""

    columns = docs.columns
    at = columns.index("text")

    def run(batches):
        for batch in batches:
            hits, texts = batch.column(columns.index(ranges)), batch.column(at)
            rows = np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(hits), 0)) > 0)
            if len(rows):
                values = texts.to_pylist()
                for row in rows.tolist():
                    values[row] = _cut(values[row], [(r["start"], r["end"]) for r in hits[row].as_py()])
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, texts.type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def _cut(text: str, ranges: list[tuple[int, int]]) -> str:
    raw = text.encode()
    words = Words(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]))
    kept, position = [], 0
    for start, end in ranges:
        kept.append(raw[position : words.starts[start]])
        position = words.ends[end - 1]
    return b"".join([*kept, raw[position:]]).decode()
