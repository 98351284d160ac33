"""Language identification with bit-sliced Bloom filters.

One table holds the filters of 64 languages, further ones have tables of their own: each slot
is a bit mask with one bit per language, so the masks at an n-gram's slots, combined by AND, name every language whose
filter contains the n-gram.  A text's hits are counted per language, the hits that a filter
of its fill gives by chance are taken off, and the language with the largest share of
known n-grams wins.

Words of one ASCII letter are too short for these n-grams.  A text of nothing else goes to
the language in whose texts such words are most likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnscope.llm.samples import labelled_sample
from churnscope.llm.storage import workers_ready
from churnscope.llm.subwords import ngrams, normalised

UNKNOWN = "und"
LEAST, MOST = 4, 5
HASH_BITS = 40
SLOT_BITS = 19
PROBES = 2
WIDTH = 64  # languages of one table


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    tables: list[tuple[int, np.ndarray]]  # number of languages, and one bit for each in every slot
    chance: np.ndarray  # share of unknown n-grams that each filter takes for known
    letters: np.ndarray  # number of each language's texts with each word of one byte; last, of all its texts

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and the share of the text's n-grams that it knows; ``und`` without a letter."""
        if not text or not self.languages or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        data = normalised(text)
        seen, hits = 0, np.zeros(len(self.languages))
        for hashed, good in ngrams(data, LEAST, MOST, HASH_BITS):
            seen += np.count_nonzero(good)
            known = []
            for size, masks in self.tables:
                found = _lookup(masks, hashed)[good]
                known += [np.count_nonzero(found & found.dtype.type(1 << i)) for i in range(size)]
            hits += known
        if not seen:
            having, texts = self.letters[:, _letters(data)], self.letters[:, -1]
            best = int(np.argmax(np.log(texts) + np.log((having + 0.5) / (texts[:, None] + 1)).sum(1)))
            return self.languages[best], float(np.mean(having[best] > 0))
        share = np.clip((hits / seen - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def _lookup(masks: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    out = masks.take(hashed & np.uint64((1 << SLOT_BITS) - 1))
    return out & masks.take(hashed >> np.uint64(HASH_BITS - SLOT_BITS))


def _letters(data: np.ndarray) -> np.ndarray:
    """Words of one byte."""
    return data[1:-1][(data[:-2] == 32) & (data[1:-1] != 32) & (data[2:] == 32)]


def build_filters(texts: list[tuple[str, str]], least_texts: int = 2) -> LanguageFilters:
    """Filters from (text, language) pairs; an n-gram enters if ``least_texts`` texts of a language have it."""
    languages = sorted({lang for _, lang in texts})
    if len(languages) > WIDTH:
        parts = [languages[i : i + WIDTH] for i in range(0, len(languages), WIDTH)]
        return _joined([build_filters([x for x in texts if x[1] in own], least_texts) for own in parts])
    kind = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if len(languages) <= n)
    masks, chance = np.zeros(1 << SLOT_BITS, kind), np.zeros(len(languages))
    letters = np.zeros((len(languages), 257))
    for text, lang in texts:
        letters[languages.index(lang), [*np.unique(_letters(normalised(text))), 256]] += 1
    for i, lang in enumerate(languages):
        each = [
            np.unique(np.concatenate([h[good] for h, good in ngrams(normalised(t), LEAST, MOST, HASH_BITS)] or [[]]))
            for t, own in texts if own == lang
        ]
        found, count = np.unique(np.concatenate(each).astype(np.uint64), return_counts=True)
        found = found[count >= min(least_texts, len(each))]
        for slot in (found & np.uint64((1 << SLOT_BITS) - 1), found >> np.uint64(HASH_BITS - SLOT_BITS)):
            masks[slot] |= kind(1 << i)
        chance[i] = np.mean((masks & kind(1 << i)) != 0) ** PROBES
    return LanguageFilters(languages, [(len(languages), masks)], chance, letters)


def _joined(parts: list[LanguageFilters]) -> LanguageFilters:
    """Filters of all languages in ``parts``."""
    languages = [lang for p in parts for lang in p.languages]
    chance, letters = (np.concatenate([getattr(p, name) for p in parts]) for name in ("chance", "letters"))
    return LanguageFilters(languages, [t for p in parts for t in p.tables], chance, letters)


def fit_languages(docs: DataFrame, per_language: int = 1500) -> LanguageFilters:
    """Learn from at most ``per_language`` documents of each ``lang`` value.

    Samples are fetched for ``WIDTH`` languages at a time, which bounds what is held at once.
    """
    usable = docs.where("doc_id is not null and lang is not null")
    languages = sorted(r["lang"] for r in usable.select("lang").distinct().collect())
    parts = []
    for first in range(0, len(languages), WIDTH):
        own = usable.where(F.col("lang").isin(languages[first : first + WIDTH]))
        rows = labelled_sample(own, own, "lang", per_language, WIDTH).collect()
        parts.append(build_filters([(r["text"], r["label"]) for r in rows]))
    return _joined(parts) if parts else build_filters([])


def predict_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), replacing columns of these names.

    Only the whole text counts.  Null texts and texts without a letter get ``und`` and 0.
    """
    spark = workers_ready(docs.sparkSession)
    shared = spark.sparkContext.broadcast(filters)
    docs = docs.drop("lang_pred", "lang_score")
    at, names = docs.columns.index(text_col), [*docs.columns, "lang_pred", "lang_score"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x.as_py()) for x in batch.column(at)]
            lang = pa.array([x for x, _ in found], pa.string())
            score = pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], names)

    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return docs.mapInArrow(each, StructType([*docs.schema, *added]))
