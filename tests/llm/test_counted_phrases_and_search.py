"""Phrases, ranked search and boosted trees, each against a plain version.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnscope.llm.boosted_quality import STATISTICS, fit_quality, score_quality, train
from churnscope.llm.phrase_trie import BURST, Trie, hashed
from churnscope.llm.phrases import collocations
from churnscope.llm.ranked_search import search
from churnscope.llm.text_bytes import slices

DOCS = "doc_id long, text string, lang string, `rank` string, f string, n string, item string, score string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(seed: int, size: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["a", "b", "C", "É", "don't", "x1", "漢字", "…", "_", "\0", "of", "the"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\v"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(size)]
    return [None, "", " \n\t ", "A.", "b " * 3000, texts[5], texts[5], *texts]


def _table(spark, texts: list[str | None]):
    langs = ["en", "de", None]
    return spark.createDataFrame([(i, t, langs[i % 3], "x", "x", "x", "x", "x") for i, t in enumerate(texts)], DOCS)


def _plain_phrases(docs: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts, size = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        best = enumerate(sorted(rows)[:top], 1)
        out += [(lang, i, p.decode(), -a, left, right, size[lang], -s) for i, (s, a, p, left, right) in best]
    return sorted(out)


@pytest.mark.parametrize("top, least", [(2000, 10), (7, 3)])
def test_phrases_match_plain_counts(spark, top, least):
    docs = _table(spark, _texts(1, 120)).repartition(5)
    plain = _plain_phrases([(r["lang"], r["text"]) for r in docs.collect()], top, least)
    assert sorted(map(tuple, collocations(docs, top, least).collect())) == plain and plain


def test_no_phrases_without_texts(spark):
    assert collocations(_table(spark, [])).count() == 0
    assert collocations(_table(spark, [None, ""])).count() == 0


def test_trie_bursts_and_spills_without_loss():
    rng = np.random.default_rng(2)
    trie, plain, found = Trie(), Counter(), Counter()
    for step in range(6):
        words = tuple(rng.integers(1, n, BURST * 6).astype(np.uint64) for n in (2000, 2000, 3))
        trie.add(words, np.ones(len(words[0]), np.int64))
        plain.update(hashed(words).tolist())
        for own, counts in trie.spill(trie.used // 2 if step % 2 else 0) if step > 2 else ():
            for key, n in zip(hashed(own).tolist(), counts.tolist()):
                found[key] += n
        if step == 2:
            assert any(isinstance(c, Trie) for c in trie.children)
    for own, counts in trie.spill(0):
        for key, n in zip(hashed(own).tolist(), counts.tolist()):
            found[key] += n
    assert found == plain and trie.used == 0


def test_slices_keep_words_whole():
    text = b"aa bbbbbbbbbb c " * 5 + b"tail"
    parts = list(slices(text, b" ", 7))
    assert b"".join(parts) == text and all(p.endswith(b" ") for p in parts[:-1])
    assert list(slices(b"", b" ")) == []


def _plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(d, Counter(term.findall(_lower(t)))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    texts, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        rows = []
        for doc, counts in held:
            m, score = 10 + 90 * sum(counts.values()) * texts // total, 0
            for t in set(term.findall(_lower(text))) & set(counts):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            rows += [(-score, doc)] * (score > 0)
        out += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most_terms", [500_000, 3])
def test_search_matches_scoring_every_document(spark, most_terms):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 80))) for _ in range(400)]
    docs = _table(spark, [*_texts(3, 60), *texts, *texts[:30]]).repartition(3)
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)] + [(90, None), (91, "W1 É! 漢字"), (92, "unseen")]
    table = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    plain = _plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], items, 10)
    assert sorted(map(tuple, search(docs, table, most_terms=most_terms).collect())) == plain


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(_table(spark, []), items).count() == 0
    assert search(_table(spark, ["a b"]), items.where("false")).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], items.schema)
    assert [r["doc_id"] for r in search(_table(spark, ["c", "a b", "c"]), twice).collect()] == [1]


def test_boosted_trees_learn_a_conjunction():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 0] > 0.3) & (rows[:, 2] < 0.6)).astype(float)
    model = train(rows[:2000], labels[:2000], np.ones(2000))
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.98
    alone = train(rows, np.ones(3000), np.ones(3000))
    assert alone.score(rows).min() > 0.99


def test_quality_scores_of_odd_tables(spark):
    good = [(i, f"some plain words number {i} in a row " * 4, "en", *["x"] * 5) for i in range(60)]
    bad = [(100 + i, f"#$% <{i}> | & " * 9, "en", *["x"] * 5) for i in range(60)]
    odd = [(200, None, None, *["x"] * 5), (201, "", None, *["x"] * 5), (201, "", None, *["x"] * 5), (None, "a", None, *["x"] * 5)]
    docs = spark.createDataFrame(good + bad + odd, DOCS)
    known = [(i, int(i < 100), 0) for i in [*range(40), *range(100, 140)]] + [(5, None, 0), (None, 1, 0)]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    model = fit_quality(docs, labels)
    rows = score_quality(docs, model).collect()
    assert len(rows) == len(good + bad + odd) and all(0 <= r["quality_score"] <= 1 for r in rows)
    held = {r["doc_id"]: r["quality_score"] for r in rows if r["doc_id"] is not None}
    assert min(held[i] for i in range(40, 60)) > 0.8 and max(held[i] for i in range(140, 160)) < 0.2
    assert score_quality(docs.where("false"), model).count() == 0
    blank = fit_quality(docs, labels.where("false"))
    assert blank.score(np.zeros((1, len(STATISTICS))))[0] == pytest.approx(0.5, abs=0.01)
