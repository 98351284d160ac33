"""Phrases whose words stand together more often than chance would have it.

Each task counts words, pairs and triples of its texts in a trie, which leaves it as sorted runs,
one for each language and partition.  A partition holds all sequences with the same first two
words, so one more task merges the runs of a partition, and only sequences that are frequent in
the whole corpus go on.  What follows are joins of small tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.hashing import prefix_hashes, span_hashes
from churnscope.llm.phrase_trie import PATH_BITS, Columns, Trie, hashed, paths
from churnscope.llm.storage import store, workers_ready
from churnscope.llm.text_bytes import slices

_FOLD = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))
HELD = 1_000_000  # sequences that a task holds before it spills
WAITING = 4 << 20  # bytes of text that are counted at once
SLICE = 1 << 20
RUN = "part int, lang string, first binary, second binary, third binary, counts binary, texts binary"


def _sequences(text: bytes) -> tuple[Columns, np.ndarray, dict[int, bytes]]:
    """Words, pairs and triples inside the pieces of a folded text, with counts and the words' texts."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (data != 32) & (data != 10), [False]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    word = span_hashes(prefix_hashes(text), start, end)
    piece = np.cumsum(data == 10)[start]
    near, far = (np.flatnonzero(piece[n:] == piece[:-n]) if len(piece) > n else np.empty(0, np.int64) for n in (1, 2))
    single, first, counts = np.unique(word, return_index=True, return_counts=True)
    none = np.zeros(len(single) + len(near), np.uint64)
    columns = (
        np.concatenate((single, word[near], word[far])),
        np.concatenate((none[: len(single)], word[near + 1], word[far + 1])),
        np.concatenate((none, word[far + 2])),
    )
    counts = np.concatenate((counts, np.ones(len(near) + len(far), np.int64)))
    texts = {w: text[s:e] for w, s, e in zip(single.tolist(), start[first].tolist(), end[first].tolist())}
    return columns, counts, texts


def _runs(lang: str, words: Columns, counts: np.ndarray, texts: dict[int, bytes], parts: int) -> Iterator[tuple]:
    """One run for each partition, in the order of the words; ``texts`` loses the words that leave."""
    part = paths(words).astype(np.int64) * parts >> PATH_BITS
    order = np.lexsort((words[2], words[1], words[0], part))
    words, counts, part = tuple(w[order] for w in words), counts[order], part[order]
    edge = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(edge[:-1], edge[1:]):
        own = tuple(w[start:end] for w in words)
        single = own[0][own[1] == 0].tolist()
        yield int(part[start]), lang, *(w.tobytes() for w in own), counts[start:end].tobytes(), b"\n".join(map(texts.pop, single))


def _count(docs: DataFrame, parts: int) -> DataFrame:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.string(), *[pa.binary()] * 5)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in RUN.split(", ")])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[Trie, dict[int, bytes]]] = {}
        waiting: dict[str, list[bytes]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            """Count the waiting texts; what a full trie gives up comes out."""
            while waiting:
                lang, found = waiting.popitem()
                trie, texts = tries.setdefault(lang, (Trie(), {}))
                for part in slices(b"\n".join(found).translate(_FOLD), b"\n", SLICE):
                    words, counts, new = _sequences(part)
                    trie.add(words, counts)
                    texts |= new
                    if sum(t.used for t, _ in tries.values()) > HELD:
                        yield from spilled(2)

        def spilled(share: int) -> Iterator[pa.RecordBatch]:
            for lang, (trie, texts) in tries.items():
                for run in trie.spill(trie.used // share if share else 0):
                    yield from (batch_of([r]) for r in _runs(lang, *run, texts, parts))

        size = 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "replace")
                waiting.setdefault(lang.as_py(), []).append(data)
                size += len(data)
                if size > WAITING:
                    yield from counted()
                    size = 0
        yield from counted()
        yield from spilled(0)

    return docs.mapInArrow(each, RUN)


def _merge(runs: DataFrame, least: int) -> DataFrame:
    """Sequences that stand in the corpus ``least`` times or more, words with their text.

    Each partition also gives a row without words that holds the number of all its words.
    """

    def merged(lang: str, rows: list[tuple]) -> pa.RecordBatch:
        words = tuple(np.frombuffer(b"".join(r[i] for r in rows), np.uint64) for i in (2, 3, 4))
        counts = np.frombuffer(b"".join(r[5] for r in rows), np.int64)
        key = hashed(words)
        order = np.argsort(key)
        first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        total = np.add.reduceat(counts[order], first)
        often = order[first[total >= least]]
        single = words[1] == 0
        text = np.full(len(counts), None, object)
        text[single] = [t for r in rows if r[6] for t in r[6].split(b"\n")]
        columns = [np.concatenate(([0], w[often].view(np.int64))) for w in words]
        total = np.concatenate(([counts[single].sum()], total[total >= least]))
        texts = [None, *(t and t.decode() for t in text[often])]
        columns = [pa.array([lang] * len(total)), *map(pa.array, columns), pa.array(total), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(b.num_rows))
        for (_, lang), own in groupby(rows, lambda r: r[:2]):
            yield merged(lang, list(own))

    names = ["lang", "first", "second", "third", "f", "text"]
    ordered = runs.repartition("part").sortWithinPartitions("part", "lang")
    return ordered.mapInArrow(each, "lang string, first long, second long, third long, f long, text string")


# Every cut of a phrase as score, length of the first part, and counts of both parts.
_CUTS = """
transform(
  filter(array(struct(1 as k, l1 as l, r1 as r), struct(2 as k, l2 as l, r2 as r)), c -> c.l is not null),
  c -> struct(1000000 * wide * wide div (cast(c.l as decimal(18)) * cast(c.r as decimal(18))) as score, c.k, c.l, c.r))
"""


def collocations(
    docs: DataFrame,
    top: int = 2000,
    least: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    parts: int | None = None,
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, as ``lang``, ``rank`` and ``phrase``.

    Phrases lie within a sentence part, which ends at ``.,;:!?`` or a line break; A-Z are
    lower-cased.  ``a``, ``l`` and ``r`` count the phrase and the two parts it is cut into, ``n`` all
    words of the language.  The score is ``1000000 * a * a div (l * r)`` at the cut where that is
    lowest.  Phrases rarer than ``least`` don't count, nor do pairs of which half or more stand
    within one longer phrase.  Equal scores rank by ``a``, then by phrase.

    Null languages count as ``und``, null texts as empty; repeated rows count each time.  ``parts``
    is the number of merged partitions, by default four for each shuffle partition.
    """
    spark = workers_ready(docs.sparkSession)
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = store(_merge(_count(texts, min(parts, 1 << PATH_BITS)), least), "phrase-counts")
    sizes = counts.where("first = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    words = counts.where("text is not null").select("lang", "first", "f", "text")
    pairs = counts.where("second <> 0 and third = 0").select("lang", "first", "second", "f")
    triples = counts.where("third <> 0").selectExpr("lang", "first as w1", "second as w2", "third as w3", "f as a")

    def word(k: int) -> DataFrame:
        return words.selectExpr("lang", f"first as w{k}", f"f as f{k}", f"text as t{k}")

    def pair(k: int) -> DataFrame:
        return pairs.selectExpr("lang", f"first as w{k}", f"second as w{k + 1}", f"f as p{k}")

    # Pairs that stand within a longer phrase half the time or more.
    longer = triples.select("lang", F.inline(F.expr("array(struct(w1, w2, a), struct(w2 as w1, w3 as w2, a))")))
    longer = longer.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longest"))
    apart = pair(1).withColumnRenamed("p1", "a").join(longer, ["lang", "w1", "w2"], "left")
    apart = apart.where("longest is null or 100 * longest < 50 * a")
    two = apart.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).selectExpr(
        "lang", "concat(t1, ' ', t2) as phrase", "a", "f1 as l1", "f2 as r1", "null as l2", "null as r2"
    )
    three = triples
    for part, keys in ((word(1), ["w1"]), (word(2), ["w2"]), (word(3), ["w3"]), (pair(1), ["w1", "w2"]), (pair(2), ["w2", "w3"])):
        three = three.join(part, ["lang", *keys])
    three = three.selectExpr(
        "lang", "concat(t1, ' ', t2, ' ', t3) as phrase", "a", "f1 as l1", "p2 as r1", "p1 as l2", "f3 as r2"
    )
    # The cut with the lowest score counts; of equal scores the one with the shorter first part.
    cuts = two.union(three).withColumn("wide", F.expr("cast(a as decimal(18))")).withColumn("cut", F.array_min(F.expr(_CUTS)))
    scored = cuts.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").selectExpr("lang", "bigint(rank) as rank", "phrase", "a", "l", "r", "n", "score")
