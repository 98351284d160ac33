"""Long texts in parts of bounded size, cut only where no word or sentence is split."""

from __future__ import annotations

from collections.abc import Iterator


def slices(data: bytes, sign: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes that end at a ``sign``; a longer run without one stays whole."""
    start = 0
    while start < len(data):
        end = len(data)
        if end - start > size:
            end = data.rfind(sign, start, start + size) + 1 or data.find(sign, start + size) + 1 or end
        yield data[start:end]
        start = end
