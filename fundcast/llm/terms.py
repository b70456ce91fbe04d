"""Terms of texts: runs of letters, in lower case from A to Z, counted as bytes."""

from __future__ import annotations


def _table(digits: bool) -> bytes:
    """Every ASCII character that belongs to no term becomes a space."""
    kept = {*range(ord("a"), ord("z") + 1), *range(0x80, 0x100), *(range(ord("0"), ord("9") + 1) if digits else ())}
    upper = range(ord("A"), ord("Z") + 1)
    return bytes(b + 32 if b in upper else b if b in kept else 32 for b in range(256))


LETTERS, LETTERS_AND_DIGITS = _table(digits=False), _table(digits=True)


def terms_of(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order; characters beyond ASCII all belong to terms."""
    return (text or b"").translate(table).split()
