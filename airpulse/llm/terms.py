"""Hashed word terms of a text.

A text's terms are its lower-cased words and the first bytes of longer words, so
that inflected forms meet in a shared stem. Words are runs of letters; characters
beyond ASCII count as letters. Terms are hashed into a fixed number of buckets;
nothing is looked up in a vocabulary, so memory doesn't grow with the corpus.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

PREFIX_BYTES = (4, 5, 6, 7)
#: Maps every ASCII character that isn't a letter to a space.
TO_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8, in order and with repeats."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


def word_terms(text: str | None, n_buckets: int) -> np.ndarray:
    """The distinct term buckets of a text in ascending order; none for null or wordless text."""
    distinct = set(words(text))
    hashes = [crc32(word, 1) for word in distinct]
    for n in PREFIX_BYTES:
        distinct = {word for word in distinct if len(word) > n}
        hashes += map(crc32, {word[:n] for word in distinct})
    return np.unique((np.array(hashes, np.uint32) % n_buckets).astype(np.int32))
