"""Training passages that contain test items.

Test items go into an inverted index with BM25 weights, each divided by what the item scores
against itself, so one threshold suits short and long items.  Every passage of every document
is a query.  Block-max WAND returns all items above the threshold: it adds up the most that
each term can give and only scores items that could get there.  The same bound, summed by
block of items over all passages of a text at once, rules out most passages before any list
is opened; there, frequent terms count with the most that they give together to any one item.

An item found this way counts only if the passage holds both its question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.hashing import distinct, sequence_hashes, word_hashes
from churnscope.llm.storage import workers_ready
from churnscope.llm.subwords import normalised

K1, B = 1.2, 0.75
BLOCK = 4
BOUNDS = 1 << 18  # upper bounds of passages and blocks of items that are held at once
SLOTS = 20
THRESHOLD = 0.7
FREQUENT = 0.25
OVERLAP = 0.7
WINDOW = 3
LEAST_PASSAGE = 64


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words, without case and ASCII signs."""
    return word_hashes(normalised(text).tobytes(), lower=False)


@dataclass
class Postings:
    items: list[int]
    weights: list[float]
    tops: list[float] = field(default_factory=list)  # of each block

    def __post_init__(self) -> None:
        self.tops = [max(self.weights[i : i + BLOCK]) for i in range(0, len(self.weights), BLOCK)]
        self.top = max(self.tops)


@dataclass
class ItemWords:
    """Words of all items; scores depend on them, however the items are split into indexes."""

    items: int = 0
    words: int = 0
    longest: int = LEAST_PASSAGE
    terms: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    spread: np.ndarray = field(default_factory=lambda: np.empty(0))  # number of items with each term

    def add(self, items: Iterable[tuple[int, str, str]]) -> ItemWords:
        words = [np.concatenate((words_of(q), words_of(a))) for _, q, a in items]
        self.items += len(words)
        self.words += sum(map(len, words))
        self.longest = max([self.longest, *map(len, words)])
        terms = np.concatenate([self.terms, *map(np.unique, words)]).astype(np.uint64)
        self.terms, back = np.unique(terms, return_inverse=True)
        self.spread = np.bincount(back, np.append(self.spread, np.ones(len(terms) - len(self.spread))))
        return self


class ItemIndex:
    """Index over (id, question, answer) items, which may be a part of those in ``known``."""

    def __init__(self, items: list[tuple[int, str, str]], known: ItemWords):
        self.ids = [i for i, _, _ in items]
        self.parts = [[distinct(sequence_hashes(words_of(t), WINDOW)) for t in (q, a)] for _, q, a in items]
        words = [np.concatenate((words_of(q), words_of(a))) for _, q, a in items]
        self.passage = known.longest
        counts = [np.unique(w, return_counts=True) for w in words]
        idf = np.log(1 + (known.items - known.spread + 0.5) / (known.spread + 0.5))
        mean = max(1.0, known.words / max(known.items, 1))
        lists: dict[int, tuple[list[int], list[float]]] = {}
        for i, (own, n) in enumerate(counts):
            weight = idf[np.searchsorted(known.terms, own)] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words[i]) / mean))
            for t, w in zip(own.tolist(), (weight / max(weight.sum(), 1e-9)).tolist()):
                both = lists.setdefault(t, ([], []))
                both[0].append(i)
                both[1].append(w)
        self.lists = {t: Postings(*both) for t, both in lists.items()}
        given = np.zeros(len(items))
        rare = []
        for t, p in sorted(self.lists.items(), key=lambda x: -len(x[1].items)):
            if len(p.items) > 1 and (given[p.items] + p.weights).max() <= FREQUENT:
                given[p.items] += p.weights
            else:
                rare.append(t)
        self.frequent = float(given.max(initial=0.0))
        self.rare = np.sort(np.array(rare, np.uint64))
        self.known = np.zeros(1 << SLOTS, bool)
        self.known[self.rare & np.uint64((1 << SLOTS) - 1)] = True
        # Rows (block of items, most that the term gives there) of each rare term, one after another.
        rows = []
        for t in self.rare.tolist():
            tops: dict[int, float] = {}
            for i, w in zip(self.lists[t].items, self.lists[t].weights):
                tops[i // BLOCK] = max(tops.get(i // BLOCK, 0.0), w)
            rows.append(tops)
        self.first = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
        self.blocks = np.array([b for r in rows for b in r], np.int64)
        self.most = np.array([w for r in rows for w in r.values()])

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that the terms score at least ``threshold`` against, by block-max WAND."""
        end, found = len(self.ids), []
        cursors = [[0, self.lists[t]] for t in terms if t in self.lists]

        def at(c: list) -> int:
            return c[1].items[c[0]] if c[0] < len(c[1].items) else end

        def move(c: list, item: int) -> None:
            items = c[1].items
            while c[0] < len(items) and items[min(c[0] // BLOCK * BLOCK + BLOCK, len(items)) - 1] < item:
                c[0] = c[0] // BLOCK * BLOCK + BLOCK
            while c[0] < len(items) and items[c[0]] < item:
                c[0] += 1

        while True:
            cursors.sort(key=at)
            most, pivot = 0.0, None
            for k, c in enumerate(cursors):
                if at(c) == end:
                    break
                most += c[1].top
                if most >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = at(cursors[pivot])
            while pivot + 1 < len(cursors) and at(cursors[pivot + 1]) == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            if at(ahead[0]) < item:
                for c in ahead:
                    move(c, item)
                ahead = [c for c in ahead if at(c) == item]
            if sum(c[1].tops[c[0] // BLOCK] for c in ahead) >= threshold:
                score = sum(c[1].weights[c[0]] for c in ahead)
                if score >= threshold:
                    found.append((item, score))
            for c in ahead:
                c[0] += 1

    def matches(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float, float, int]]:
        """Verified items in a whole text: id, score, shares of question and answer, first word of the passage."""
        words = words_of(text)
        if not len(words) or not self.ids:
            return []
        best: dict[int, tuple[int, float, float, float, int]] = {}
        for a in self._promising(words, threshold):
            b = a + 2 * self.passage
            windows = None
            for item, score in self.search(set(words[a:b].tolist()), threshold):
                if windows is None:
                    windows = {w: distinct(sequence_hashes(words[a:b], w)) for w in range(1, WINDOW + 1)}
                shares = [self._share(item, part, words[a:b], windows) for part in (0, 1)]
                if min(shares) >= overlap and (item not in best or score > best[item][1]):
                    best[item] = (self.ids[item], min(score, 1.0), *shares, int(a))
        return list(best.values())

    def _promising(self, words: np.ndarray, threshold: float) -> Iterator[int]:
        """Starts of the passages that could reach the threshold with some item.

        A long text is judged in parts, so that memory doesn't grow with its length times the number of items.
        """
        size = max(1, BOUNDS * BLOCK // max(len(self.ids), 1)) * self.passage
        for low in range(0, len(words), size):
            yield from (low + a for a in self._starts(words[low : low + size + self.passage], threshold) if a < size)

    def _starts(self, words: np.ndarray, threshold: float) -> list[int]:
        at = np.flatnonzero(self.known.take((words & np.uint64((1 << SLOTS) - 1)).astype(np.int64)))
        count, steps = -(-len(self.ids) // BLOCK), len(words) // self.passage + 2
        bound = np.zeros((steps, count))
        if len(at):
            term = np.searchsorted(self.rare, words[at])
            term[term == len(self.rare)] = 0
            real = self.rare[term] == words[at]
            step, term = np.divmod(np.unique(at[real] // self.passage * len(self.rare) + term[real]), len(self.rare))
            size = self.first[term + 1] - self.first[term]
            row = np.repeat(self.first[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
            place = np.repeat(step, size) * count + self.blocks[row]
            bound = np.bincount(place, self.most[row], steps * count).reshape(steps, count)
        most = (bound[:-1] + bound[1:]).max(1) + self.frequent
        starts = np.flatnonzero(most >= threshold - 1e-9) * self.passage
        return [int(a) for a in starts if a < len(words)]

    def _share(self, item: int, part: int, words: np.ndarray, windows: dict[int, np.ndarray]) -> float:
        own = self.parts[item][part]
        if not len(own):
            return 1.0
        # A part shorter than the window is hashed as a whole, at its own width.
        return max(float(np.isin(own, w, assume_unique=True).mean()) for w in windows.values())


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    overlap: float = OVERLAP,
    block: int = 20_000,
) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    ``docs`` has ``doc_id``, ``text``; ``items`` has ``item_id``, ``question``, ``answer``.  Returns
    ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25 score), ``question_overlap``,
    ``answer_overlap`` (shares of their three-word windows) and ``first_word`` of the best passage.

    Items are indexed ``block`` at a time, which bounds what goes to the executors; each further
    block reads the documents once more.  The result doesn't depend on ``block``.  Null ids, null texts and items without words match
    nothing.  Repeated documents repeat their rows.
    """
    spark = workers_ready(docs.sparkSession)
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
    items = items.select(F.col("item_id").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    items = items.where("item_id is not null and concat(question, answer) <> ''").distinct()
    chosen = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    known = ItemWords()
    for some in batched(items.toLocalIterator(), block):
        known.add(some)

    def against(part: list[tuple[int, str, str]]) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex(part, known))

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc.as_py(), *m)
                    for doc, text in zip(*batch.columns)
                    for m in index.value.matches(text.as_py(), threshold, overlap)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])

        return chosen.mapInArrow(each, schema)

    found, part = None, []
    for row in items.orderBy("item_id", "question", "answer").toLocalIterator():
        part.append(tuple(row))
        if len(part) == block:
            found, part = (against(part) if found is None else found.union(against(part))), []
    if part or found is None:
        found = against(part) if found is None else found.union(against(part))
    return found


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items from ``item_id``, ``text``: the last sentence is the answer, what stands before it the question."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+$", "")
    answer = F.regexp_extract(text, r"(?s)(?:^|[.!?]\s+)([^.!?]*\S*)$", 1)
    whole = benchmark.select("item_id", text.alias("whole"), answer.alias("answer"))
    return whole.selectExpr("item_id", "left(whole, length(whole) - length(answer)) as question", "answer")
