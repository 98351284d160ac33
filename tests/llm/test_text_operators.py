"""Row-level operators: personal data, chats, pieces, languages, toxicity, quality rules.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from churnscope.llm.chats import Template, digest_chats, format_chats
from churnscope.llm.decision_lists import fit_decision_list
from churnscope.llm.languages import build_filters, fit_languages, predict_languages
from churnscope.llm.personal_data import BASE_KINDS, find_spans, locate_personal_data, mask
from churnscope.llm.pieces import Pieces, encode_samples, read_pieces
from churnscope.llm.text_measures import measure_texts
from churnscope.llm.toxicity import score_toxicity, train

ODD = [None, "", " \n\t ", "a", "▁ \0 \ud83d"[:4], "x" * 5000, "same same same same same same"]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [("ip", *m.span())] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        out += [("card", *m.span())] * (13 <= len(digits) <= 19 and _luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [("phone", *m.span())] * (9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return out


def test_spans_match_plain_patterns():
    rng = random.Random(3)
    for alphabet in ("a@.+0125 -()_é", "@.a1-", "4 0-"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
            assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == _plain_spans(text), text


def test_masking_and_extra_kinds():
    text = "mail a@b.org, see https://x.org/a. password=abc12345 end"
    assert mask(text) == "mail <EMAIL>, see <URL>. password=<ACCOUNT> end"
    assert mask(None) is None and mask("") == ""


def test_personal_data_table(spark):
    docs = spark.createDataFrame([(1, "a@b.org 1.2.3.4", "x"), (2, None, "y"), (2, None, "y")], "doc_id long, text string, spans string")
    rows = sorted(locate_personal_data(docs).collect())
    assert [(r.doc_id, r.n_email, r.n_ip, r.spans) for r in rows] == [(1, 1, 1, "email:0:7,ip:8:15"), (2, 0, 0, ""), (2, 0, 0, "")]


def test_templates_read_back():
    rng, template = random.Random(5), Template()
    bits = ["<", "\\", "|start|>", "</s>", "[INST]", "INST]", "<|end|>", "<|says|>", "a", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 9)))
        assert list(template.read("".join(t for t, _ in template.segments(text, text)))) == [(text, text)]


def test_conversations(spark):
    rows = [(1, 1, "assistant", "hi"), (1, 0, "user", "</s>"), (2, 0, "assistant", None), (None, None, None, None)]
    found = digest_chats(format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.in_order) for r in found.collect()}
    assert got == {1: (2, 2, True), 2: (1, 0, False), None: (1, 0, False)}
    assert digest_chats(format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return read_pieces()


def test_pieces_round_trip(pieces):
    texts = [t or "" for t in ODD] + ["a▁ b  c\n\n", "日本😀", "\ud800x"]
    for text, found in zip(texts, Pieces(pieces).sample(np.arange(len(texts)), texts, 3)):
        assert len({tuple(s[0].tolist()) for s in found}) == len(found) >= 1
        assert all(Pieces(pieces).decode(s[0].tolist()) == text for s in found) if len(text) < 100 else True


def test_pieces_are_drawn_without_replacement(pieces):
    vocabulary, n = Pieces(pieces, sharpness=0.3), 20_000
    pairs, share = collections.Counter(), {}
    for found in vocabulary.sample(np.arange(n), ["the"] * n, 2):
        ids = [tuple(s[0].tolist()) for s in found]
        pairs[tuple(ids)] += 1
        share |= {i: math.exp(s[1]) for i, s in zip(ids, found)}
    for (a, b), count in pairs.items():
        expected = share[a] * share[b] / (1 - share[a])
        assert abs(count / n - expected) < 5 * math.sqrt(expected / n) + 1e-3


def test_every_segmentation_counts(pieces):
    """Log-probabilities are those over all ways to write the text, also within long runs and across blanks."""
    vocabulary = Pieces(pieces)
    ids = {p: i for i, p in enumerate(pieces)}
    texts = ["-" * 30 + "there", "if x:\n        return", "List<?>", "https://example.org/" + "informationretrieval" * 60]
    for text, found in zip(texts, vocabulary.sample(np.arange(len(texts)), texts, 2)):
        marked = "▁" + text.replace(" ", "▁")
        total = [0.0]  # logarithms
        for end in range(1, len(marked) + 1):
            ways = [(start, ids.get(marked[start:end])) for start in range(max(0, end - 16), end)]
            ways = [total[start] + math.log(vocabulary.weight[i]) for start, i in ways if i is not None]
            total.append(np.logaddexp.reduce(ways or [total[-1] + math.log(vocabulary.rare)]))
        for own, log_prob, _ in found:
            assert vocabulary.decode(own.tolist()) == text
            if vocabulary.byte[10] not in own:
                assert log_prob == pytest.approx(np.log(vocabulary.weight[own]).sum() - total[-1])
            else:
                own = own[own != vocabulary.byte[10]]
                assert log_prob == pytest.approx(np.log(vocabulary.weight[own]).sum() + math.log(vocabulary.rare) - total[-1])


def test_encoding_table(spark, pieces):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (2, None)], "doc_id long, text string")
    rows = encode_samples(docs, pieces, k=2).collect()
    assert len([r for r in rows if r.doc_id == 1]) == 4 and len({tuple(r.pieces) for r in rows if r.doc_id == 1}) == 2
    assert [len(r.pieces) for r in rows if r.doc_id == 2]


def _sentences(rng: random.Random, syllables: list[str], n: int) -> list[str]:
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    return [" ".join(word() for _ in range(40)) for _ in range(n)]


def test_languages(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ta", "lo", "mi", "ne"], "bb": ["sch", "ung", "ber", "ö"]}
    filters = build_filters([(t, k) for k, s in kinds.items() for t in _sentences(rng, s, 60)])
    for kind, syllables in kinds.items():
        assert all(filters.predict(t)[0] == kind for t in _sentences(rng, syllables, 40))
    rows = predict_languages(spark.createDataFrame([(1, None, 3), (2, "12 ½ !", 4)], "doc_id int, text string, lang_pred int"), filters)
    assert [(r.lang_pred, r.lang_score) for r in rows.collect()] == [("und", 0.0)] * 2
    assert build_filters([]).predict("text") == ("und", 0.0)


def test_language_of_single_letters():
    filters = build_filters([("a house and a tree", "en"), ("a cat", "en"), ("y el mar o la casa", "es"), ("y un gato", "es")])
    assert filters.predict("A.") == ("en", 1.0) and filters.predict("Y, o: y") == ("es", 1.0)
    assert filters.predict("q")[0] in ("en", "es")
    assert filters.predict("7") == ("und", 0.0)


def test_many_languages(spark):
    rows = [(2 * i + k, f"w{i}ord x{i}yz some{i}thing", f"l{i:02}") for i in range(70) for k in range(2)]
    filters = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(filters.predict(text)[0] == lang for _, text, lang in rows)


def test_toxicity_of_unseen_forms(spark):
    rng = random.Random(2)
    clean = _sentences(rng, ["ta", "lo", "mi", "ne", "ra"], 600)
    toxic = [f"{t} grumpf{rng.choice(['o', 'ig', 'er', 'en'])} {t}" for t in clean[:200]]
    model = train([(t, 0) for t in clean[200:500]] + [(t, 1) for t in toxic[:150]])
    assert np.mean([model.score(t) >= 0.5 for t in toxic[150:]]) > 0.95
    assert model.score(f"{clean[501]} grumpfisch {clean[502]}") > 0.5
    assert np.mean([model.score(t) >= 0.5 for t in clean[500:]]) < 0.05
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD) if i != 4], "doc_id int, text string")
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(docs, model).collect())
    assert 0 < train([]).score("x") < 1


def test_all_of_a_long_clean_text_is_learned():
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(7))
    clean = [" ".join(word("abcdefghijklm") for _ in range(600)) for _ in range(5)]
    toxic = [" ".join(word("nopqrstuvwxyz") for _ in range(6)) for _ in range(40)]
    model = train([(t, 0) for t in clean] + [(t, 1) for t in toxic])
    assert max(model.worst(t) for t in clean) < -2


def test_measures_and_rules(spark):
    rng = random.Random(4)
    texts = [(i, t) for i, t in enumerate(ODD) if i != 4]
    texts += [(100 + i, " ".join(rng.choice("abcdef#\n") for _ in range(rng.randint(0, 60)))) for i in range(300)]
    measured = measure_texts(spark.createDataFrame(texts, "doc_id long, text string")).cache()
    got = {r.doc_id: tuple(r)[1:6] for r in measured.collect()}
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        under = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert got[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(under))
    labels = measured.selectExpr("doc_id", "int(symbol_share < 0.15) as quality")
    rules = fit_decision_list(measured, labels, ("symbol_share", "word_length"))
    wrong = measured.join(labels, "doc_id").where(rules.keeps() != (labels.quality == 1)).count()
    # Thresholds lie on 32-quantiles, so one interval's rows may fall on the wrong side.
    assert rules.rules and wrong <= measured.count() / 32
    assert fit_decision_list(measured, labels.limit(0), ("symbol_share",)).rules == []
