"""Vectorised hashes of the words and word sequences of one UTF-8 text.

A word is a run of bytes other than space and the control characters 9 to 13.
All separators are ASCII, so working on bytes gives the same words as working on
characters.  Hashes are 64 bits wide; two different sequences of one corpus
collide with negligible probability.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"
_IS_WORD = bytes(c not in _SEPARATORS for c in range(256))
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """Running polynomial hash; entry ``i`` covers the first ``i`` bytes.  ``lower`` folds A-Z."""
    data = np.frombuffer(text, np.uint8)
    out = np.zeros(len(data) + 1, np.uint64)
    value = (_BYTE_LOWER if lower else _BYTE).take(data)
    value *= powers(len(data))[0]
    np.cumsum(value, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span stands."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word."""
    inside = np.frombuffer(b"\0" + text.translate(_IS_WORD) + b"\0", np.uint8)
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[::2], edge[1::2]


def word_hashes(text: bytes, lower: bool = True) -> np.ndarray:
    """One hash per word; ``lower`` folds A-Z first."""
    start, end = word_spans(text)
    return span_hashes(prefix_hashes(text, lower), start, end)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` words; a shorter sequence gives one for all of it."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i : len(words) - width + 1 + i]
    return mix(out)
