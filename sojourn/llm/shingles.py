"""Word tokenization for shingling, shared by both near-duplicate operators."""

import re
from collections.abc import Iterator

# Long texts are tokenized in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")


def iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield overlapping chunks of words, split on ASCII whitespace with A-Z lowercased.

    Every shingle falls in exactly one chunk. A chunk is shorter than a shingle only if the whole
    text is, and a text without words yields no chunks.
    """
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + BLOCK_BYTES)
        stop = separator.end() if separator else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            has_full_shingle = True
    if words and not has_full_shingle:
        yield words
