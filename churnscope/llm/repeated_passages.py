"""Removal of long byte strings that also stand earlier in the corpus.

Which strings of ``LENGTH`` bytes occur twice is a question for a suffix array, but sorting
every suffix of a corpus together is out of reach.  Each string of that length is therefore
filed under its *anchor*, the ``GRAM``-byte piece in it with the least hash.  Equal strings
have equal anchors, so each anchor's strings can be sorted apart from all others.

Per anchor the strings are sorted in two steps, deep after shallow: a multikey sort on the
first ``SHALLOW`` bytes, then, for the groups that still agree, blind tries.  A trie node
stores only the place where its strings first differ and branches on that byte; all tries of
a batch grow together, one level at a time.

Little text has to move for that.  Anchors that occur once can't repeat anything; a filter of
fixed size rules them out.  The strings of an anchor form one stretch in each text, and stretches
with the same hash are equal, which settles most repeats without their text.  Only where
different stretches share an anchor does their text go to the sort, again behind a filter.  Should
the filters fill up on a huge corpus, more text moves, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.hashing import mix, powers, prefix_hashes, span_hashes
from churnscope.llm.storage import store, workers_ready

LENGTH = 100
GRAM = 32
SHALLOW = 16
FILTER_BITS = 27
SUFFIXES = 100_000  # sorted together; one anchor's strings always are


def anchors(text: bytes, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last start of the strings filed under it.

    ``prefix`` are the running hashes of the text.
    """
    count = len(text) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(len(prefix))[1][: len(prefix) - GRAM])
    # Upper half hash, lower half place: the least value names the leftmost least hash.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wide, width = LENGTH - GRAM + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[: len(least) - wide + width], least[wide - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return grams[at[first]], first, np.append(first[1:], count) - 1


def _grouped(*keys: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def equal_strings(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``LENGTH`` bytes at ``start`` within their groups.

    Returns the order and a flag for each place in it where a new string begins.
    """
    text = data[start[:, None] + np.arange(LENGTH)]
    words = text[:, :SHALLOW].copy().view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], group))
    new = _grouped(group[order], *words[order].T)
    done = np.zeros(len(order), bool)
    while True:
        # Strings alone in their group, or known to be equal, need no more comparison.
        name = np.cumsum(new) - 1
        size = np.bincount(name)
        open_ = np.flatnonzero((size[name] > 1) & ~done)
        if not len(open_):
            return order, new
        head = np.flatnonzero(new)[name[open_]]
        rows = text[order[open_], SHALLOW:]
        differs = rows != text[order[head], SHALLOW:]
        depth = np.where(differs.any(1), differs.argmax(1), LENGTH)
        edge = np.flatnonzero(_grouped(name[open_]))
        branch = np.repeat(np.minimum.reduceat(depth, edge), np.diff(edge, append=len(open_)))
        leaf = branch == LENGTH
        done[open_[leaf]] = True
        open_, branch, own = open_[~leaf], branch[~leaf], name[open_][~leaf]
        if len(open_):
            byte = rows[~leaf][np.arange(len(open_)), branch]
            by = np.lexsort((byte, own))
            order[open_] = order[open_[by]]
            new[open_] |= _grouped(own, byte[by])


def _shared_strings(doc: np.ndarray, start: np.ndarray, texts: list[bytes], key: np.ndarray) -> np.ndarray:
    """Spans (document, start, end) of strings that stand earlier too, from whole groups of equal ``key``.

    ``texts`` are different stretches of ``LENGTH`` bytes or more, whose every string belongs to the key.
    """
    size = np.array([len(t) for t in texts])
    each = size - LENGTH + 1
    offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.repeat(np.cumsum(size) - size, each) + offset
    order, new = equal_strings(data, at, np.unique(key, return_inverse=True)[1].repeat(each))
    d, s = np.repeat(doc, each)[order], (np.repeat(start, each) + offset)[order]
    name = np.cumsum(new) - 1
    by = np.lexsort((s, d, name))
    head = by[np.flatnonzero(new)][name]
    again = (d != d[head]) | (s != s[head])
    d, s = d[again], s[again]
    by = np.lexsort((s, d))
    d, s = d[by], s[by]
    edge = np.flatnonzero(_grouped(d, s - np.arange(len(s))))
    last = np.append(edge[1:], len(s)) - 1 if len(s) else edge
    return np.stack((d[edge], s[edge], s[last] + LENGTH), 1)


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits of fixed number, set at the place of every key."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            part = (place >> np.uint64(FILTER_BITS - 8)).astype(np.int64)
            for p in np.unique(part).tolist():
                own = parts.setdefault(p, np.zeros(1 << (FILTER_BITS - 8), np.uint8))
                own[(place[part == p] & np.uint64((1 << (FILTER_BITS - 8)) - 1)).astype(np.int64)] = 1
        for p, own in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([np.packbits(own).tobytes()])], ["part", "bits"])

    slices = keys.repartition(F.shiftrightunsigned("key", 56)).mapInArrow(bits, "part long, bits binary")
    seen = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    width = 1 << (FILTER_BITS - 11)
    for row in slices.toLocalIterator():
        seen[row["part"] * width : (row["part"] + 1) * width] |= np.frombuffer(bytes(row["bits"]), np.uint8)
    return seen


def _within(filter_: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Numbers of the keys that the filter lets through."""
    place = (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero((filter_[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1)


def _filed(batch: pa.RecordBatch, filter_: np.ndarray) -> tuple:
    """The stretches whose anchor passes the filter: anchor, content, document, start and end.

    Then follow the row of each stretch in the batch and the bytes of all texts.
    """
    columns: list[list[np.ndarray]] = [[np.empty(0, np.uint64)], *([np.empty(0, np.uint64 if i == 0 else np.int64)] for i in range(5))]
    data = [(t.as_py() or "").encode() for t in batch.column(1)]
    for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), data)):
        prefix = prefix_hashes(text)
        key, first, last = anchors(text, prefix)
        good = _within(filter_, key)
        if len(good):
            start, end = first[good], last[good] + LENGTH
            content = span_hashes(prefix, start, end)
            size = len(good)
            for column, new in zip(columns, (key[good], content, np.full(size, doc), start, end, np.full(size, row))):
                column.append(new)
    return *(np.concatenate(c) for c in columns), data


def _whole_keys(work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to rows in order of their first column, many keys at a time and never to part of a key."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) * (LENGTH - GRAM) // 2 >= SUFFIXES:
                table = pa.Table.from_batches(held)
                key = table.column(0).to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield work(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield work(pa.Table.from_batches(held))

    return each


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``doc``, ``a``, ``b``) covered by strings that start earlier; spans may overlap.

    ``docs`` has ``doc`` (long) and ``text``.  Earlier means a smaller id, or the same id and an
    earlier start.
    """
    spark = workers_ready(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [(t.as_py() or "").encode() for t in batch.column(1)]
            found = [anchors(t, prefix_hashes(t))[0] for t in data]
            key = np.concatenate([np.empty(0, np.uint64), *found])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    twice = docs.mapInArrow(keys, "key long").groupBy("key").count().where("count > 1").select("key")
    shared = spark.sparkContext.broadcast(_filter(twice))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, content, doc, start, end = _filed(batch, shared.value)[:5]
            # A stretch that this batch has earlier is settled here: it goes on by document, so
            # that one passage in very many documents spreads out.
            order = np.lexsort((start, doc, content, key))
            best = np.empty(len(order), np.int64)
            new = _grouped(key[order], content[order])
            best[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            settled = (doc != doc[best]) | (start != start[best])
            key[settled] = mix(doc[settled].view(np.uint64))
            arrays = [pa.array(c.view(np.int64)) for c in (key, content, doc, start, end)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(settled)], ["key", "content", "doc", "start", "end", "settled"])

    def equal(table: pa.Table) -> pa.RecordBatch:
        """Spans that repeat an earlier stretch as a whole, and as ``a`` the keys with different stretches."""
        key, content, doc, start, end, settled = (c.to_numpy() for c in table.columns)
        known = np.stack((doc[settled], start[settled], end[settled]), 1)
        key, content, doc, start, end = (c[~settled] for c in (key, content, doc, start, end))
        order = np.lexsort((start, doc, content, key))
        key, content, doc, start, end = (c[order] for c in (key, content, doc, start, end))
        new = _grouped(key, content)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (doc != doc[first]) | (start != start[first])
        spans = np.concatenate((known, np.stack((doc[again], start[again], end[again]), 1)))
        own, contents = np.unique(key[new], return_counts=True)
        mixed = own[contents > 1]
        columns = [np.concatenate((c, mixed)) for c in spans.T]
        is_key = np.arange(len(columns[0])) >= len(spans)
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(is_key)], ["doc", "a", "b", "is_key"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, content, doc, start, end, row, data = _filed(batch, asked.value)
            order = np.lexsort((start, doc, content, key))
            lead = order[_grouped(key[order], content[order])]
            own = [data[r][a:b] for r, a, b in zip(row[lead].tolist(), start[lead].tolist(), end[lead].tolist())]
            arrays = [pa.array(c[lead].view(np.int64)) for c in (key, content, doc, start)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(own, pa.binary())], ["key", "content", "doc", "start", "text"])

    def different(table: pa.Table) -> pa.RecordBatch:
        """Spans of strings that different stretches under one key share."""
        key, content, doc, start = (table.column(i).to_numpy() for i in range(4))
        order = np.lexsort((start, doc, content, key))
        lead = order[_grouped(key[order], content[order])]
        own, contents = np.unique(key[lead], return_counts=True)
        lead = lead[contents[np.searchsorted(own, key[lead])] > 1]
        found = np.empty((0, 3), np.int64)
        if len(lead):
            found = _shared_strings(doc[lead], start[lead], table.column(4).take(pa.array(lead)).to_pylist(), key[lead])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.astype(np.int64).copy()], ["doc", "a", "b"])

    def by_key(rows: DataFrame) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key")

    filed = docs.mapInArrow(stretches, "key long, content long, doc long, start long, end long, settled boolean")
    whole = store(by_key(filed).mapInArrow(_whole_keys(equal), "doc long, a long, b long, is_key boolean"), "equal-stretches")
    asked = spark.sparkContext.broadcast(_filter(whole.where("is_key").select(F.col("a").alias("key"))))
    moved = docs.mapInArrow(texts, "key long, content long, doc long, start long, text binary")
    partly = by_key(moved).mapInArrow(_whole_keys(different), "doc long, a long, b long")
    return whole.where("not is_key").drop("is_key").union(partly)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that repeat a string of ``LENGTH`` bytes from earlier.

    Strings are judged on the input, not on what is left of it, and never cross documents.
    Returns the id, ``kept`` (binary, as a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate removed runs.  Null texts count as
    empty.  Rows with equal ids are told apart by nothing: what stands at one place in each is
    no repeat, and bytes repeated in one are removed from all.  A null id comes before all others.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    base = base.withColumn("doc", F.coalesce("id", F.lit(-(1 << 62))))
    spans = store(repeated_spans(base.select("doc", "text")), "repeats")
    lists = spans.groupBy("doc").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text, a, b in zip(*batch.columns):
                data = (text.as_py() or "").encode()
                if a.is_valid and data:
                    ends = np.clip(np.array([a.values, b.values]), 0, len(data))
                    change = np.bincount(ends[0], minlength=len(data) + 1) - np.bincount(ends[1], minlength=len(data) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    rows.append((i.as_py(), kept, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
                else:
                    rows.append((i.as_py(), data, len(data), 0, 0))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_col, "kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    joined = base.join(lists, "doc", "left").select("id", "text", "a", "b")
    return joined.mapInArrow(cut, f"`{id_col}` long, kept binary, n_bytes long, n_removed long, n_spans long")
