"""Terms of texts: runs of letters, or letters and digits, with only A to Z lower-cased.

Every character beyond ASCII counts as a letter.  Texts are handled as UTF-8
bytes: one table turns all other characters into spaces, so splitting finds
the terms without a pattern.
"""

from __future__ import annotations


def term_table(digits: bool) -> bytes:
    """What every byte becomes: itself, its lower case, or a space between terms."""
    return bytes(b if b >= 128 or 97 <= b <= 122 or digits and 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str | None, table: bytes) -> list[bytes]:
    """All terms of a text in order, as UTF-8; none of NULL."""
    return text.encode("utf-8").translate(table).split() if text else []
