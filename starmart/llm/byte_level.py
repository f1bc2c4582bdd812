"""How byte-level vocabularies write bytes as characters."""

from __future__ import annotations

#: The character of each byte: visible Latin-1 characters stand for themselves, the other bytes, in
#: order, for the characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CHARACTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BYTES = {c: b for b, c in CHARACTERS.items()}


def written(text: str) -> str:
    """``text`` as the vocabulary writes it: a character for each byte of its UTF-8."""
    return "".join(map(CHARACTERS.__getitem__, text.encode()))


def bytes_of(token: str) -> bytes:
    """The bytes that a token stands for."""
    return bytes(map(_BYTES.__getitem__, token))
