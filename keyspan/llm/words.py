"""Split UTF-8 text into words, working on bytes."""

from __future__ import annotations

import string

_LETTERS = (string.ascii_lowercase + string.digits).encode()

#: Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and blanks the rest.
_PLAIN = bytes(b if b >= 0x80 or b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged."""
    return text.split() if text else []
