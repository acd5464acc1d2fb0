"""Words of a text in runs of bounded size, so that a very long text takes little memory."""

from __future__ import annotations

from collections.abc import Iterator

# Bytes of a run, but for its last word.
RUN_BYTES = 1 << 20

# Letters, digits and every character beyond ASCII stay, A-Z in lower case; the rest parts words.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_runs(text: str | None) -> Iterator[list[bytes]]:
    """The words ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` of a text in lower case, in UTF-8; none for a null text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + RUN_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
