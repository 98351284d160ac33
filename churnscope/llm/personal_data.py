"""Personal data in texts: anchors first, then local parsers.

One Aho-Corasick automaton finds every place where personal data can begin or be told:
at-signs, plus signs, digits, address schemes and words such as ``token`` or ``password``.
From each anchor a small parser of its kind expands to the full span and validates it
(number ranges, digit counts, check digits).  Text without anchors is never parsed.

Kinds: ``email``, ``ip``, ``card``, ``phone``, ``url`` (an address with a scheme), ``account``
(the value given to an identifier cue) and ``iban``.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.storage import workers_ready

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "iban")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "account", "iban", "key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP_RUN, _IP = re.compile(r"[0-9.]+"), re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_RUN, _CARD = re.compile(r"[0-9 -]+"), re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"'|]+")
_VALUE = re.compile(r"[A-Za-z0-9_-]{0,30}\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9+/_=.-]{8,})")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])")

Span = tuple[str, int, int]


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, sign)
    for kind, words in (("url", SCHEMES), ("account", CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _check_97(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_spans(text: str | None) -> list[Span]:
    """All spans (kind, start, end) in code points, ordered by kind as in ``KINDS``, then start.

    Spans of one kind never overlap; spans of different kinds may.  A candidate that fails
    its check is dropped as a whole.
    """
    text = text or ""
    found: list[Span] = []
    past = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        found.append((kind, start, end))
        past[kind] = end

    for last, what in _anchors().iter(text):
        if what == "@":
            start = last
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                add("email", start, m.end())
        elif what == "+":
            if last >= past["phone"] and (m := _PHONE.match(text, last)):
                past["phone"] = m.end()
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    add("phone", last, m.end())
        elif isinstance(what, str):
            if last >= past["ip"]:
                past["ip"] = end = _IP_RUN.match(text, last).end()
                for m in _IP.finditer(text, last, end):
                    if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split("."))):
                        found.append(("ip", m.start(), m.end()))
            if last >= past["card"]:
                past["card"] = end = _CARD_RUN.match(text, last).end()
                for m in _CARD.finditer(text, last, end):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and _luhn(digits):
                        found.append(("card", m.start(), m.end()))
            start = last - 2
            if start >= past["iban"] and (m := _IBAN.match(text, start)) and not text[start - 1 : start].isalnum():
                if _check_97(m[0]):
                    add("iban", start, m.end())
        else:
            kind, size = what
            if last < past[kind]:
                continue
            if kind == "url":
                if m := _URL.match(text, last + 1):
                    add(kind, last + 1 - size, last + 1 + len(m[0].rstrip(".,;:!?)")))
            elif (m := _VALUE.match(text, last + 1)) and any(c.isdigit() for c in m[1]):
                add(kind, m.start(1), m.end(1))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(found, key=lambda s: (order[s[0]], s[1]))


def mask(text: str | None, spans: list[Span] | None = None) -> str | None:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text) if spans is None else spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; null texts stay null."""
    workers_ready(docs.sparkSession)
    at, names = docs.columns.index(text_col), docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask(x.as_py()) for x in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names)

    return docs.mapInArrow(each, docs.schema)


def locate_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, a count per base kind, a digest of the base spans, and all spans.

    Null and empty texts have no spans.  Repeated rows give repeated results.
    """
    workers_ready(docs.sparkSession)
    counts = [f"n_{kind}" for kind in BASE_KINDS]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(x.as_py()) for x in batch.column(1)]
            columns = [batch.column(0)]
            columns += [pa.array([sum(s[0] == kind for s in x) for x in found], pa.int64()) for kind in BASE_KINDS]
            base = [written([s for s in x if s[0] in BASE_KINDS]) for x in found]
            columns.append(pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()))
            columns.append(pa.array([written(x) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [id_col, *counts, "base_sha256", "spans"])

    columns = ", ".join(f"{c} long" for c in (id_col, *counts))
    chosen = docs.selectExpr(f"cast(`{id_col}` as long)", f"`{text_col}`")
    return chosen.mapInArrow(each, f"{columns}, base_sha256 string, spans string")
