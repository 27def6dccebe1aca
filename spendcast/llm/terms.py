"""The terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z."""

from __future__ import annotations

import re
from collections.abc import Iterator

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: What each byte of a text in UTF-8 becomes, so that only spaces separate terms.
_SPACED = bytes(c if _TERM.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
#: Texts are split in pieces of about this many bytes, cut between terms.
PIECE_BYTES = 1 << 20


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists of bounded size; a null text has none."""
    data, at = (text or "").encode().translate(_SPACED), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
