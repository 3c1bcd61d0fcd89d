"""Token ids of whole texts, word by word, with a bounded cache.

Byte-level tokenizers of this family split a text before they merge, and a
space before a word always starts a new piece. So a text can be cut there, and
words seen before need not be encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# White space next to other white space or at an end: the plain cuts don't hold there.
UNEVEN = re.compile(r"\s\s|^\s|\s\Z")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

MAX_WORDS = 300_000
MAX_LENGTH = 48


class Recent(dict):
    """Entries of bounded number, of which those in use stay.

    When it is full, all entries become the older half and the previous older
    half is dropped. A recalled entry moves back.
    """

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def keep(self, word: str, packed: bytes) -> bytes:
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed


class TokenCache(Recent):
    """Packed little-endian 32-bit ids of words after a space; ``pack`` gives those of a text.

    A text can be cut before any space but one between other white space. So
    no key is empty or starts with white space.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.line_starts = Recent()  # by the word after a line break

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            return self.keep(word, self.older[word])
        if not word or word[0].isspace():
            raise KeyError(word)
        if "\n" in word and not UNEVEN.search(word):
            first, *starts = word.split("\n")
            return self[first] + b"".join([self.line_starts.get(x) or self.line_start(x) for x in starts])
        return self.keep(word, self.encode(" " + word))

    def line_start(self, word: str) -> bytes:
        return self.line_starts.keep(word, self.line_starts.older.get(word) or self.encode("\n" + word))

    def pack(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except KeyError:  # white space around a space
            first, *words = LONE_SPACE.split(text)
            return self.encode(first) + b"".join(map(self.__getitem__, words))
