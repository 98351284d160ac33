"""Measures of whole texts from SQL functions alone.

A word is a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MEASURES = (
    "word_length",
    "symbol_share",
    "repeat_share",
    "duplicate_line_share",
    "distinct_share",
    "capital_share",
    "exclamation_share",
)

# Hash of every window of three words.
_WINDOWS = """
zip_with(
  zip_with(hashes, slice(hashes, 2, size(hashes)), (a, b) -> xxhash64(a, b)),
  slice(hashes, 3, size(hashes)),
  (ab, c) -> xxhash64(ab, c))
"""
# Windows as (hash, position), sorted: equal ones stand side by side.
_SORTED = "sort_array(transform(windows, (h, i) -> struct(h, bigint(i) as at)))"
_REPEATED = """
sort_array(transform(
  filter(sorted, (w, k) -> get(sorted, k - 1).h <=> w.h or get(sorted, k + 1).h <=> w.h),
  w -> w.at))
"""
# Words under at least one repeated window: windows that overlap add only their new words.
_COVERED = """
aggregate(repeated, struct(0L as n, -3L as last), (s, at) -> struct(s.n + least(3L, at - s.last) as n, at as last), s -> s.n)
"""


def measure_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document with counts and the shares named in ``MEASURES``.

    Counts: ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words`` (words in
    three-word windows that the text has twice or more).  Null texts count as empty; shares of an
    empty text are 0.
    """
    text = docs.selectExpr(f"`{id_col}` as doc_id", f"coalesce(`{text_col}`, '') as text")
    split = text.selectExpr(
        "doc_id",
        r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '') as words",
        r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') as lines",
        r"length(regexp_replace(text, '[^#*$%&|<>]+', '')) as n_symbols",
        r"length(regexp_replace(text, '\\P{Lu}+', '')) as capitals",
        "length(regexp_replace(text, '[^!]+', '')) as exclamations",
    )
    hashed = split.selectExpr(
        "* except (words, lines)",
        "size(words) as n_words",
        "length(array_join(words, '')) as word_chars",
        "size(lines) as n_lines",
        "size(lines) - size(array_distinct(lines)) as n_dup_lines",
        "transform(words, w -> xxhash64(w)) as hashes",
    )
    windows = hashed.selectExpr(
        "* except (hashes)",
        "size(array_distinct(hashes)) as n_distinct",
        # The last two entries reach over the end of the text.
        f"slice({_WINDOWS}, 1, greatest(n_words - 2, 0)) as windows",
    )
    # Only texts that repeat a window need their windows sorted.
    ordered = windows.selectExpr(
        "* except (windows)", f"case when size(array_distinct(windows)) < size(windows) then {_SORTED} end as sorted"
    )
    repeated = ordered.selectExpr("* except (sorted)", f"{_REPEATED} as repeated")
    counted = repeated.selectExpr("* except (repeated)", f"coalesce({_COVERED}, 0L) as n_repeat_words")
    share = "coalesce(try_divide({}, {}), 0D) as {}"
    return counted.selectExpr(
        "doc_id",
        *(f"bigint({c}) as {c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        share.format("word_chars", "n_words", "word_length"),
        share.format("n_symbols", "word_chars", "symbol_share"),
        share.format("n_repeat_words", "n_words", "repeat_share"),
        share.format("n_dup_lines", "n_lines", "duplicate_line_share"),
        share.format("n_distinct", "n_words", "distinct_share"),
        share.format("capitals", "word_chars", "capital_share"),
        share.format("exclamations", "n_words", "exclamation_share"),
    )
