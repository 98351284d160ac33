"""Hashed character n-grams of whole texts, taken inside words with one blank on either side.

Texts are handled as lower-case UTF-8 bytes, in which ASCII signs count as blanks; a letter
beyond ASCII therefore fills two places or more of an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLANK = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def normalised(text: str | None) -> np.ndarray:
    """Lower-case bytes with every sign turned into a blank, one blank before and after."""
    data = f" {text or ''} ".lower().encode("utf-8", "replace").translate(_BLANK)
    return np.frombuffer(data, np.uint8)


def ngrams(data: np.ndarray, least: int, most: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the hashes (``bits`` wide) at every start, and which of them count.

    An n-gram counts if it has no blank but at its ends.
    """
    blank = data == 32
    value = data.astype(np.uint64)
    good = np.ones(len(data), bool)
    for n in range(2, most + 1):
        if len(data) < n:
            return
        value = value[:-1] | (data[n - 1 :].astype(np.uint64) << np.uint64(8 * (n - 1)))
        good = good[:-1]
        if n > 2:
            good = good & ~blank[n - 2 : -1]
        if n >= least:
            hashed = (value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
            yield (hashed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits), good
