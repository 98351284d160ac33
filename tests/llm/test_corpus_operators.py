"""Operators that compare documents with each other, against brute force on made-up texts."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from churnscope.llm import contamination, similar_sets
from churnscope.llm.contamination import find_contamination, split_items
from churnscope.llm.curve_shards import hilbert_index, hilbert_shards, write_shards
from churnscope.llm.repeated_passages import LENGTH, remove_repeats
from churnscope.llm.similar_sets import similar_groups
from corpus_pipeline import one_of_each_group, without_benchmarks

SCHEMA = "doc_id long, text string, component int, key string"


def _table(spark, texts: dict[int | None, str | None]):
    return spark.createDataFrame([(i, t, 0, "k") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts with copies, near copies, a passage that many share, and odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(900)]
    line = " ".join(rng.choice(words) for _ in range(40))
    out: dict[int, str | None] = {0: None, 1: "", 2: "  \n", 3: "one two", 4: "One  two", 5: "one two three four five"}
    base: list[list[str]] = []
    for i in range(6, 150):
        if base and rng.random() < 0.6:
            own = list(rng.choice(base))
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = rng.choice(words)
        else:
            own = [rng.choice(words) for _ in range(rng.choice([6, 30, 120, 400]))]
        base.append(own)
        out[i] = " ".join(own) + (" " + line if i % 3 == 0 else "")
    return out


def test_groups_are_exact(spark, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r.doc: (r.n_shingles, r.component) for r in similar_groups(_table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in texts}
    assert similar_groups(_table(spark, {}).limit(0)).count() == 0


def test_pairs_grow_with_the_copies(spark, monkeypatch):
    """Copies in random order that are similar to one text, but mostly not to each other."""
    rng = random.Random(7)
    compared: list[int] = []
    verified = similar_sets._verified
    monkeypatch.setattr(similar_sets, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))

    def pairs(copies: int) -> int:
        rows, ids = [], rng.sample(range(10**9), 3 * copies)
        for group in range(3):
            words = [f"g{group}w{i}" for i in range(200)]
            for k in range(copies):
                own = list(words)
                for place in rng.sample(range(5, 195), 3 if k else 0):
                    own[place] = f"new{rng.random()}"
                rows.append((ids[group * copies + k], " ".join(own), group))
        compared.clear()
        found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string, origin long"))
        origin = {i: g for i, _, g in rows}
        components = {(origin[r.doc], r.component) for r in found.collect()}
        assert len(components) == 3
        return sum(compared)

    few, many = pairs(60), pairs(120)
    assert many < 3 * few and many < 12 * 3 * 120


def test_a_pair_leaves_the_comparison_once(spark):
    """However many keys two documents share."""
    tokens = np.arange(200, dtype=np.uint64)
    docs = [(i, len(tokens), similar_sets.parity(tokens)) for i in range(4)]
    sizes = spark.createDataFrame(docs, "doc long, n_shingles long, parity binary")
    apart = spark.createDataFrame([(key, i, i) for key in range(-25, 25) for i in range(4)], "key long, doc long, part long")
    found = similar_sets._all_partners(apart, sizes, 75).collect()
    assert sorted((r.a, r.b) for r in found) == list(combinations(range(4), 2))


def test_texts_that_share_an_id_stay(spark):
    words = {k: " ".join(f"{k}{i}" for i in range(30)) for k in "abc"}
    rows = [(1, words["a"]), (2, words["a"]), (2, words["b"]), (2, words["b"]), (2, words["c"]), (None, words["a"])]
    kept = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(1, words["a"]), (2, words["b"]), (2, words["c"]), (None, words["a"])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_a_clean_text_outlives_a_leaking_one_with_its_id(spark, tmp_path):
    clean, item = (" ".join(f"{k}{i}" for i in range(40)) for k in "ab")
    spark.createDataFrame([(1, f"{item}. {item[:60]}.")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, clean), (1, f"{clean} {item}. {item[:60]}."), (None, clean), (2, None)], "doc_id long, text string")
    kept = without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_long_texts_are_searched_in_parts(spark, monkeypatch):
    words = [f"w{i}" for i in range(3000)]
    parts = [(i, " ".join(words[50 * i : 50 * i + 20]), words[50 * i + 20]) for i in range(60)]
    items = spark.createDataFrame(parts, "item_id long, question string, answer string")
    docs = _table(spark, {7: " ".join(words)})
    whole = sorted(map(tuple, find_contamination(docs, items).collect()))
    assert len(whole) == 60
    known = contamination.ItemWords()
    rows = [tuple(r) for r in items.collect()]
    known.add(rows)
    monkeypatch.setattr(contamination, "BOUNDS", 1)
    parts = contamination.ItemIndex(rows, known).matches(" ".join(words), contamination.THRESHOLD, contamination.OVERLAP)
    assert sorted((7, *m) for m in parts) == whole


def test_repeats_are_removed_exactly(spark, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - LENGTH + 1):
            if data[s : s + LENGTH] in seen:
                gone[s : s + LENGTH] = b"\1" * LENGTH
            seen.add(data[s : s + LENGTH])
        spans = sum(b and not a for a, b in pairwise([0, *gone]))
        expected[i] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    assert sum(e[2] for e in expected.values())
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in remove_repeats(_table(spark, texts)).collect()} == expected


def test_contamination(spark, texts):
    rng = random.Random(9)
    item = lambda: " ".join("".join(rng.choice("uvwxyz") for _ in range(4)) for _ in range(12))
    items = {i: f"{item()}? {item()}." for i in range(30)}
    docs = {i: t for i, t in texts.items() if i < 60} | {1000 + i: f"{texts[80]} {t.upper()} {texts[90]}" for i, t in items.items()}
    docs |= {2000 + i: f"{texts[80]} {t.split('?')[0]}" for i, t in items.items()}  # the question alone
    table = split_items(spark.createDataFrame([*items.items(), (99, None), (98, "")], "item_id long, text string"))
    found = find_contamination(_table(spark, docs), table, block=12)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + i, i) for i in items}


def test_partial_matches_do_not_depend_on_blocks(spark):
    rng = random.Random(10)
    words = ["".join(rng.choice("uvwxyz") for _ in range(4)) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words[i // 2 :], k=12 + i)), " ".join(rng.choices(words, k=8))) for i in range(30)]
    docs = {100 * k + i: f"{q} {a}"[: -6 * k] for i, q, a in items for k in range(1, 6)}
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = [find_contamination(_table(spark, docs), table, overlap=0.1, block=b).collect() for b in (7, 100)]
    scores = [{(r.doc_id, r.item_id): round(r.score, 9) for r in rows} for rows in found]
    assert scores[0] == scores[1] and min(scores[0].values()) < 1


def test_curve_visits_neighbours(spark):
    cells = spark.createDataFrame([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], "x int, y int, z int")
    path = [(r.x, r.y, r.z) for r in sorted(hilbert_index(cells, ["x", "y", "z"], 3, "at").collect(), key=lambda r: r["at"])]
    assert all(sum(abs(i - j) for i, j in zip(a, b)) == 1 for a, b in pairwise(path))


def test_shards(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3 and i % 11}", i * i % 97) for i in range(203)] + [(5, "s5", 25)] * 3
    df = spark.createDataFrame(rows, "id long, source string, size long")
    shards: dict[int, list[int]] = {}
    for r in hilbert_shards(df, ["source", "size"], "id", 8).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in shards.values()} <= {25, 26} and len(shards) == 8
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert hilbert_shards(df.limit(0), ["source", "size"], "id", 8).count() == 0


def test_written_shards_hold_their_rows(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "id % 7 as size")
    sharded = hilbert_shards(rows, ["size"], "id", 4)
    write_shards(sharded, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards").select(sharded.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sharded.collect()))


def test_shards_keep_columns_of_any_name(spark):
    names = ["id", "gray", "turned", "flip", "_part", "row", "_cell0", "a.b"]
    df = spark.createDataFrame([tuple(range(i, i + 8)) for i in range(20)], names)
    sharded = hilbert_shards(df, ["gray", "row"], "id", 4)
    assert sharded.columns == [*names, "curve", "shard", "slot"]
    assert sorted(tuple(r)[:8] for r in sharded.collect()) == [tuple(range(i, i + 8)) for i in range(20)]


def test_shards_tell_long_texts_apart(spark):
    rows = [(i, f"https://www.example.org/{i % 20:02}", 1) for i in range(200)] + [(200, "archive", 1)]
    sharded = hilbert_shards(spark.createDataFrame(rows, "id long, source string, size long"), ["source", "size"], "id", 10)
    assert sharded.select("source", "shard").distinct().count() <= 21 + 9
