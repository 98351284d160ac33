"""Documents whose sets of word shingles are nearly equal, found exactly.

The universe of shingle hashes is cut into segments, finer for larger sets (a *size
band* holds sets within a factor of four).  If two sets differ in at most ``H``
shingles, each difference spoils at most one segment, so among the first ``H + 1``
segments that hold anything one is equal in both.  A document therefore indexes only
that many of its segments.

Segments are allocated by cost.  Shingles that very many documents share are kept out
of the segments and come last, one by one, so that common passages don't bring unrelated
documents together.  A document with too few segments left also indexes each segment
with one shingle deleted: such a segment is only lost to two differences, which buys
the missing budget.  Nothing in this choice can lose a pair; it only moves cost.

Documents that share an index key are compared with the smallest document of the key.  Those
still in different groups are then compared with their most similar partner under the key, which
for copies of one text is mostly that text, and what is left apart after that with all others.
Every comparison that counts is made on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.hashing import distinct, mix, sequence_hashes, word_hashes
from churnscope.llm.storage import store, workers_ready

WORDS = 5
PERCENT = 75
COMMON_SAMPLE = 16  # one in so many documents is read to find common shingles
COMMON_LEAST = 4  # documents of that sample that must share one
COMMON_MOST = 200_000  # bound on the list that goes to all executors
LEAST_KEYS = 16  # of a document's keys, to tell where a pair has been met before


def shingles(text: str | bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    data = text.encode() if isinstance(text, str) else text or b""
    return distinct(sequence_hashes(word_hashes(data), words))


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate((a, b)), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _band_keys(tokens: np.ndarray, common: np.ndarray, band: int, need: int) -> list[np.ndarray]:
    salt = np.uint64(band + 1)
    own = tokens if not len(common) else tokens[~common]
    keys, budget = [], 0
    if len(own):
        segment = own >> np.uint64(64 - 2 * (band + 1))
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        mixed = mix(own)
        total = np.add.reduceat(mixed, first)
        if len(first) >= need:
            return [mix(total[:need] + salt)]
        size = np.diff(first, append=len(own))
        many = np.repeat(size, size) > 1
        keys += [mix(total + salt), mix((np.repeat(total, size) - mixed)[many] + salt)]
        budget = int(np.minimum(size, 2).sum())
    if budget < need and len(common):
        rest = tokens[common][: need - budget]
        keys.append(mix(mix(rest) + salt + np.uint64(64)))
        budget += len(rest)
    if budget < need:
        keys.append(mix(mix(tokens) + salt + np.uint64(128)))
    return keys


def index_keys(tokens: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two similar sets share at least one.

    ``tokens``: a sorted set; ``common``: sorted hashes that come last.
    """
    n = len(tokens)
    if not n:
        return tokens
    largest = 100 * n // percent
    # Sets of a and b shingles that are similar differ in at most this share of a + b.
    need = max((n + largest) * (100 - percent) // (100 + percent), 0) + 1
    is_common = np.empty(0, bool)
    if len(common):
        at = np.searchsorted(common, tokens)
        at[at == len(common)] = 0
        is_common = common[at] == tokens
    band = (n.bit_length() - 1) // 2
    keys = _band_keys(tokens, is_common, band, need)
    if largest >= 4 ** (band + 1):
        keys += _band_keys(tokens, is_common, band + 1, need)
    return distinct(np.concatenate(keys))


def parity(tokens: np.ndarray) -> bytes:
    """One bit per slot: whether an odd number of the set's hashes fall into it.

    A shingle that only one of two sets has flips one bit, so sets differ in at least as
    many shingles as their parities differ in bits.
    """
    size = max(1024, 1 << len(tokens).bit_length())
    count = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((count & 1).astype(np.uint8)).tobytes()


def may_be_similar(n_a: int, a: bytes, n_b: int, b: bytes, percent: int = PERCENT) -> bool:
    """False only if the sets behind two parities can't be similar."""
    if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    x, y = (x, y) if len(x) >= len(y) else (y, x)
    while len(x) > len(y):
        # A slot number in half as many slots lacks the highest bit.
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= (n_a + n_b) * (100 - percent)


def likely_pairs(
    sizes: np.ndarray, parities: list[bytes], parts: np.ndarray, percent: int = PERCENT
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set its later partners in other parts that may be similar; ``sizes`` ascend.

    The last array has the least share of both sets' shingles in which the partners differ.
    """
    width = np.array([len(p) for p in parities])
    own = {w: np.frombuffer(b"".join(p for p in parities if len(p) == w), np.uint8).reshape(-1, w) for w in set(width.tolist())}
    # Similar sets have parities of equal or double width, as sizes ascend.
    folded = {w // 2: m[:, : w // 2] ^ m[:, w // 2 :] for w, m in own.items()}
    at = {w: int(np.searchsorted(width, w)) for w in own}
    last = np.searchsorted(sizes, 100 * sizes // percent, "right")
    for i in range(len(sizes)):
        w, stop = int(width[i]), int(last[i])
        end = at[w] + len(own[w])
        near = own[w][i + 1 - at[w] : max(0, min(stop, end) - at[w])]
        if stop > end and 2 * w in own:
            near = np.concatenate((near, folded[w][: stop - end]))
        if not len(near):
            continue
        differ = np.bitwise_count(near ^ own[w][i - at[w]]).sum(1, dtype=np.int64)
        j = np.arange(i + 1, i + 1 + len(near))
        good = (differ * (100 + percent) <= (sizes[i] + sizes[j]) * (100 - percent)) & (parts[j] != parts[i])
        if good.any():
            yield i, j[good], differ[good] / (sizes[i] + sizes[j[good]])


def nearest_pairs(pairs: Iterator[tuple[int, np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of the likely pairs of ``size`` sets only the nearest partner of each, so no more pairs than sets."""
    least, partner = np.full(size, 2.0), np.full(size, -1)
    for i, j, differ in pairs:
        nearer = differ < least[j]
        least[j[nearer]], partner[j[nearer]] = differ[nearer], i
        k = int(differ.argmin())
        if differ[k] < least[i]:
            least[i], partner[i] = differ[k], j[k]
    for i in np.flatnonzero(partner >= 0).tolist():
        yield i, partner[i : i + 1], least[i : i + 1]


def nearest_partners(key: np.ndarray, size: np.ndarray, doc: np.ndarray, part: np.ndarray, parities: list, percent: int) -> list[np.ndarray]:
    """Pairs of one key: each document with its most similar partner in another group."""
    pairs = list(nearest_pairs(likely_pairs(size, parities, part, percent), len(size)))
    i, j = (np.array([int(x) for x in side], np.int64) for side in ([p[0] for p in pairs], [p[1][0] for p in pairs]))
    return [np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])]


def partnered(key: np.ndarray, size: np.ndarray, doc: np.ndarray, part: np.ndarray, parities: list, percent: int) -> list[np.ndarray]:
    """The documents of one key that may be similar to one in another group."""
    found = np.zeros(len(doc), bool)
    for i, j, _ in likely_pairs(size, parities, part, percent):
        found[i] = found[j] = True
    return [doc[found]]


def new_partners(
    key: np.ndarray, size: np.ndarray, doc: np.ndarray, part: np.ndarray, parities: list, least: list, percent: int
) -> list[np.ndarray]:
    """All pairs of one key that may be similar, but for those that an earlier key is known to hold.

    ``least`` has some of each document's smallest keys.  The smallest key of a pair always returns it.
    """
    earlier = [{k for k in keys if k < key[0]} for keys in least]
    pairs = [(i, j) for i, js, _ in likely_pairs(size, parities, part, percent) for j in js.tolist() if earlier[i].isdisjoint(earlier[j])]
    i, j = np.array(pairs, np.int64).reshape(-1, 2).T
    return [np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])]


def _within_keys(compare: Callable[..., list[np.ndarray]], names: list[str], percent: int):
    """Compares the documents of each key in memory, so that only what ``compare`` finds leaves the task."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
            columns = [table.column(i).to_numpy() for i in range(4)] + [c.to_pylist() for c in table.columns[4:]]
            key = columns[0]
            edge = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                found = compare(*(c[a:b] for c in columns), percent)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)

        for batch in batches:
            held.append(batch)
            if batch.num_rows and held[0].column(0)[0] != batch.column(0)[batch.num_rows - 1]:
                table = pa.Table.from_batches(held)
                cut = int(np.searchsorted(table.column(0).to_numpy(), batch.column(0)[batch.num_rows - 1].as_py()))
                yield from out(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from out(pa.Table.from_batches(held))

    return each


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def common_shingles(docs: DataFrame, id_col: str, text_col: str, words: int) -> np.ndarray:
    """Shingles that many documents of a fixed share of all documents have."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                if len(found):
                    yield pa.RecordBatch.from_arrays([_signed(found)], ["token"])

    part = docs.where(F.pmod(F.xxhash64(id_col), F.lit(COMMON_SAMPLE)) == 0).select(text_col)
    counted = part.mapInArrow(each, "token long").groupBy("token").count().where(F.col("count") >= COMMON_LEAST)
    top = counted.orderBy(F.desc("count"), "token").limit(COMMON_MOST).toPandas()["token"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar.

    Parities rule out nearly all others before any text moves.
    """

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, *rest = batch.columns
            good = [may_be_similar(*row, percent) for row in zip(*(c.to_pylist() for c in rest))]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = batch.columns
            good = [similar(shingles(s.as_py(), words), shingles(t.as_py(), words), percent) for s, t in zip(x, y)]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    for side in "ba":
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.struct("n_shingles", "parity").alias(f"set_{side}")), side)
    pairs = pairs.select("a", "b", "set_a.*", F.col("set_b.n_shingles").alias("n"), F.col("set_b.parity").alias("p"))
    pairs = store(pairs.mapInArrow(likely, "a long, b long"), "likely-pairs")
    left = docs.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    found = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return found.mapInArrow(each, "a long, b long")


def _still_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of each key that lie in different groups."""
    same = Window.partitionBy("key")
    lone = shared.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    lone = lone.select("key", "doc", F.coalesce("component", "doc").alias("part"))
    apart = lone.withColumns({"low": F.min("part").over(same), "high": F.max("part").over(same)}).where("low <> high")
    apart = store(apart.select("key", "doc", "part"), "apart")
    # Keys with the same documents say the same.
    sets = apart.groupBy("key").agg(F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    return apart.join(sets.groupBy("s", "n").agg(F.min("key").alias("key")).select("key"), "key")


def _side_by_side(apart: DataFrame, sizes: DataFrame, *more: str) -> DataFrame:
    """The documents of each key in order of size, with their parities."""
    rows = apart.join(sizes.select("doc", "n_shingles", "parity"), "doc").select("key", "n_shingles", "doc", "part", "parity", *more)
    return rows.repartition("key").sortWithinPartitions("key", "n_shingles")


def _all_partners(apart: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """All pairs in different groups that may be similar.

    Copies of one text share most of their keys.  So only documents leave the first comparison, and
    the few that have a partner then tell under which key each pair is new.
    """
    near = _side_by_side(apart, sizes).mapInArrow(_within_keys(partnered, ["doc"], percent), "doc long").distinct()
    apart = store(apart.join(store(near, "partnered"), "doc", "left_semi"), "apart")
    least = apart.groupBy("doc").agg(F.slice(F.sort_array(F.collect_set("key")), 1, LEAST_KEYS).alias("least"))
    rows = _side_by_side(apart.join(least, "doc"), sizes, "least")
    return rows.mapInArrow(_within_keys(new_partners, ["a", "b"], percent), "a long, b long")


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Group documents linked by a shingle Jaccard similarity of at least ``percent``.

    Returns ``doc`` (the id), ``n_shingles`` and ``component``: the smallest id
    reachable by links, itself included.  A text with fewer than ``words`` words is one
    shingle.  Null, empty and blank texts have none and link with nothing.  Rows with a
    null id are left out; repeated ids with different texts each keep their own row and
    share a component.  Other columns of ``docs`` are not read.
    """
    spark = workers_ready(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    common = spark.sparkContext.broadcast(common_shingles(docs, "doc", "text", words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x.as_py(), words) for x in batch.column(1)]
            digest = [np.add.reduce(mix(s + np.uint64(k))) if len(s) else np.uint64(0) for k in (1, 2) for s in sets]
            n = len(sets)
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64())]
            columns += [_signed(np.array(x, np.uint64)) for x in (digest[:n], digest[n:])]
            columns.append(pa.array([parity(s) for s in sets], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "d1", "d2", "parity"])

    sizes = store(docs.mapInArrow(sketch, "doc long, n_shingles long, d1 long, d2 long, parity binary"), "shingle-sets")
    filled = sizes.where("n_shingles > 0")
    first = filled.groupBy("d1", "d2").agg(F.min("doc").alias("rep"), F.count("*").alias("n"))
    copies = (
        filled.join(first.where("n > 1"), ["d1", "d2"]).select(F.col("doc").alias("a"), F.col("rep").alias("b"))
    )
    copies = store(copies, "equal-sets")
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal sets are linked already, so one of each that this task meets is enough.
        seen: set[int] = set()
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for x in batch.column(1):
                tokens = shingles(x.as_py(), words)
                digest = hash(tokens.tobytes())
                found.append(tokens[:0] if digest in seen else index_keys(tokens, common.value, percent))
                seen.add(digest)
            if sum(map(len, found)):
                owner = np.repeat(ids, [len(k) for k in found])
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), pa.array(owner)], ["key", "doc"])

    same = Window.partitionBy("key")
    shared = (
        docs.mapInArrow(keys, "key long, doc long")
        .select("key", "doc", F.min("doc").over(same).alias("first"), F.max("doc").over(same).alias("last"))
        .where("first <> last")
    )
    shared = store(shared.select("key", "doc", "first"), "shared-keys")
    stars = store(shared.where("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct(), "pairs")
    links = store(_verified(stars, sizes, docs, words, percent), "links")
    groups = store(connected_components(links.union(copies)), "groups")

    checked = stars
    for nearest in (True, False):
        apart = _still_apart(shared, groups)
        if nearest:
            found = _side_by_side(apart, sizes).mapInArrow(_within_keys(nearest_partners, ["a", "b"], percent), "a long, b long")
        else:
            found = _all_partners(apart, sizes, percent)
        found = store(found.distinct().join(checked, ["a", "b"], "left_anti"), "pairs")
        more = store(_verified(found, sizes, docs, words, percent), "links")
        checked = checked.union(found)
        if not more.isEmpty():
            tree = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = store(connected_components(tree.union(more)), "groups")
    return (
        sizes.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
    )
