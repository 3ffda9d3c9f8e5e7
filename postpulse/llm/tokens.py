"""Whole-text tokenising with the tokenizers library, each distinct word encoded once.

Most words of a corpus repeat, and both supported vocabulary kinds never build
a token across the gap between a word and the white space after it.  So a text
is encoded as the joined ids of its words, taken from a cache of bounded size.
A text with white space that can't be cut this way (doubled, leading, trailing
or unusual) is encoded as a whole; the ids are the same either way.
"""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept per Python worker; the cache starts afresh beyond it.
CACHE_WORDS = 800_000


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


class TextEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes; ``encode`` does so for a text."""

    def __init__(self, path: str):
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        ids = lambda s: self.whole.encode(s, add_special_tokens=False).ids
        #: Whether white space is dropped, as in vocabularies that mark word ends.
        self.drops_space = ids("a b") == ids("a") + ids("b")
        self.lowers = ids("A") == ids("a")

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            if self.drops_space:
                return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
            first, *rest = text.replace("\n", " \n").split(" ")
            return self[(first,)] + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """Ids of a word of letters only, straight from the vocabulary's merge model."""
        if self.lowers:
            low = "".join(c.lower() for c in word)
            if not low.isalpha() or not unicodedata.is_normalized("NFC", word):
                return self._plain(word)
            word = low
        mapped = (space + word).encode().decode("latin-1").translate(_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()

    def __missing__(self, key: str | tuple) -> bytes | None:
        if len(self) >= CACHE_WORDS:
            self.clear()
        word, space = (key[0], "") if isinstance(key, tuple) else (key, " ")
        if self.drops_space:
            space = ""
        elif word.startswith("\n"):
            word, space = word[1:], "\n"
        if not self.drops_space and (not word or word[0].isspace() or word[-1].isspace()):
            ids = None
        else:
            head = word.rstrip(string.punctuation)
            if head.isalpha() and space != "\n":
                ids = self._letters(head, space)
                if head != word:
                    ids += self[(word[len(head):],)]
            elif head.isalpha():
                ids = self._plain("\n") + self[(word,)]
            else:
                ids = self._plain(space + word)
        self[key] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a vocabulary file."""
    return TextEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
