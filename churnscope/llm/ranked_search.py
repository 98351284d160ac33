"""Ranked search: the best documents for each of many queries, found with bit-sliced signatures.

The first pass reduces every text to its length and its counts of the terms that some query
asks for.  The second works on blocks of documents.  A block's signature is a table of bits with
a column for each document and a row (slice) for each hash value.  A term sets a few bits of
every document that holds it, so the slices of a query's terms, combined with AND and summed with
the terms' weights, bound each document's score from above.  Only documents whose bound reaches
the query's best scores so far are scored exactly; no other document can be in the result.

A term of a text is a longest run of ASCII letters, digits and characters beyond ASCII; only A-Z
are lower-cased.  With N texts that have a term, L terms in all of them, and df texts that hold
a term, its weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  A term that stands tf times in
a text of n terms adds ``weight * (10**9 * tf div (1000 * tf + 8 * m))``, where
``m = 10 + 90 * n * N div L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import store, workers_ready
from churnscope.llm.text_bytes import slices

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
BLOCK = 4096  # documents
SLICES = 2048
HASHES = 2  # slices of each term
MOST = 10**6  # no count of a term gives more than this times its weight


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded number of bytes at a time."""
    for part in slices((text or "").encode("utf-8", "replace").translate(_FOLD), b" "):
        yield part.split()


def _factor(times: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    return 10**9 * times // (1000 * times + 8 * length)


def _query_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item`` and ``term``, once for each distinct pair."""
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("item is not null")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                for part in _terms(text.as_py()):
                    terms = list(set(part))
                    columns = [pa.array([item.as_py()] * len(terms), item.type), pa.array(terms, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "term"])

    return rows.mapInArrow(each, f"item {rows.schema['item'].dataType.simpleString()}, term binary").distinct()


def _counted_terms(docs: DataFrame, terms: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Number of terms of each text, and the numbers and counts of those in ``terms``.

    Texts without any term are left out.
    """
    number = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                size, counts = 0, Counter()
                for part in _terms(text.as_py()):
                    size += len(part)
                    counts.update([known[t] for t in part if t in known])
                if size:
                    out.append((doc.as_py(), size, list(counts), list(counts.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 4, kinds)], ["doc_id", "n", "terms", "counts"]
            )

    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
    return rows.mapInArrow(each, "doc_id long, n long, terms array<int>, counts array<long>")


class Block:
    """Term counts of some documents, and their signature."""

    def __init__(self, size: int, doc: np.ndarray, term: np.ndarray, times: np.ndarray, place: np.ndarray):
        """``doc`` is in ascending order; ``place`` has the slices of each term."""
        self.term, self.times = term, times
        self.first = np.searchsorted(doc, np.arange(size + 1))
        self.once, self.again = (self._slices(size, doc[on], place[term[on]]) for on in (times > 0, times > 1))

    @staticmethod
    def _slices(size: int, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
        bits = np.zeros((SLICES, size), bool)
        for column in place.T:
            bits[column, doc] = True
        return np.packbits(bits, axis=1)

    def bounds(self, place: np.ndarray, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
        """No document scores more than this for the terms with these slices and weights."""

        def weighed(slices: np.ndarray) -> np.ndarray:
            held = np.bitwise_and.reduce(slices[place], axis=1)
            total = np.zeros(len(length), np.int64)
            for bits, w in zip(np.unpackbits(held, axis=1, count=len(length)), weight):
                total += bits * w
            return total

        one = _factor(1, length)
        return weighed(self.once) * one + weighed(self.again) * (MOST - one)

    def scores(self, docs: np.ndarray, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weight`` has one entry for each term that any query asks for."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[docs] - ends + sizes, sizes)
        worth = weight[self.term[at]] * _factor(self.times[at], np.repeat(length[docs], sizes))
        running = np.concatenate(([0], np.cumsum(worth)))
        return running[ends] - running[ends - sizes]


def _best(score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score))[:top]
    return score[order], doc[order]


def _search(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], terms: int, spread: tuple[int, int], top: int) -> DataFrame:
    """The best ``top`` documents that each task finds for each query: ``query``, ``doc_id``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)
    place = np.random.default_rng(5).integers(0, SLICES, (terms, HASHES))
    texts, length_sum = spread

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                yield batch.slice(start, BLOCK)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        found = [(none, none)] * len(shared.value)
        weight = np.zeros(terms, np.int64)
        for batch in blocks(batches):
            ids, n, held, times = batch.columns
            ids = ids.to_numpy()
            length = 10 + 90 * n.to_numpy() * texts // length_sum
            doc = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            block = Block(len(ids), doc, held.flatten().to_numpy(), times.flatten().to_numpy(), place)
            for q, (asked, worth) in enumerate(shared.value):
                bound = block.bounds(place[asked], worth, length)
                weight[asked] = worth
                likely = np.argsort(-bound, kind="stable")[: 4 * top]
                # The likeliest first: their exact scores rule out most of the others.
                for docs in (likely, None):
                    score, best = found[q]
                    least = score[-1] if len(score) == top else 1
                    if docs is None:
                        bound[likely] = 0
                        docs = np.flatnonzero(bound >= least)
                    exact = block.scores(docs, weight, length)
                    good = exact >= least
                    found[q] = _best(np.concatenate((score, exact[good])), np.concatenate((best, ids[docs[good]])), top)
                weight[asked] = 0
        for q, (score, best) in enumerate(found):
            columns = [pa.array(np.full(len(best), q, np.int32)), pa.array(best), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counted.mapInArrow(each, "query int, doc_id long, score long")


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    most_terms: int = 500_000,
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``top`` best documents.

    Equal scores rank by ascending id, and documents without any of an item's terms don't appear.
    Null and empty texts have no terms.  Documents without an id count in the weights but are never
    returned; documents that share an id rank one by one.  Rows of ``items`` that share an id ask
    for the terms of all of them; items without an id are ignored.  Other columns don't matter.

    Items are dealt into groups of about ``most_terms`` terms, which bounds what is broadcast; each
    group takes one pass over the documents.
    """
    workers_ready(docs.sparkSession)
    asked = store(_query_terms(items, item_col, text_col), "query-terms")
    groups = 1 + asked.count() // most_terms
    group = F.pmod(F.xxhash64("item"), F.lit(groups))
    parts = [_search_group(docs, asked.where(group == g), top, id_col, text_col) for g in range(groups)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.withColumnRenamed("item", "item_id")


def _search_group(docs: DataFrame, asked: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.groupBy("item").agg(F.array_sort(F.collect_list("term")).alias("terms")).orderBy("item").collect()
    terms = sorted({bytes(t) for r in rows for t in r["terms"]})
    counted = store(_counted_terms(docs, terms, id_col, text_col), "term-counts")
    texts, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = np.zeros(len(terms), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    number = {t: i for i, t in enumerate(terms)}
    places = [np.array([number[bytes(t)] for t in r["terms"]], np.int64) for r in rows]
    found = _search(counted.where("doc_id is not null"), [(p, weight[p]) for p in places], len(terms), (texts, length), top)
    kind = asked.schema["item"].dataType.simpleString()
    names = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(rows)], f"query int, item {kind}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(names, "query").select("item", "rank", "doc_id", "score")
