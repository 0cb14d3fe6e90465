"""Cut UTF-8 texts into words, fast and in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def word_table(characters: bytes) -> bytes:
    """A translation table that keeps the ASCII ``characters``, lower-cases A-Z if they hold letters,
    turns the rest of ASCII into spaces and leaves all other characters of UTF-8 as they are."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for code in characters:
        table[code] = code
        if code in LETTERS:
            table[code - 32] = code
    return bytes(table)


def word_lists(text: bytes | None, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists from about ``size`` bytes each; none for NULL."""
    data, start = (text or b"").translate(table), 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
