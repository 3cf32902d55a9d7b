"""Token ids of whole texts, with each word encoded once."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: The Latin-1 characters of the classes that split patterns name.
CLASSES = {
    r"\s": "\t-\r \x85\xa0",
    r"\p{L}": "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == "L"),
    r"\p{N}": "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == "N"),
}


def tokenizer_text(folder: str | None, name: str) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``.

    The driver reads it and sends it with the tasks, so workers need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """From a word, as the tokenizer splits it, to its ids as little-endian 32-bit integers.

    For lower-casing, byte-level tokenizers that drop white space and never
    join text across it.  Latin text is split by the tokenizer file's own
    pattern and each word is encoded once; other text takes the
    tokenizer's whole path, word by word.  At most about ``limit`` words are
    remembered at a time.
    """

    def __init__(self, tokenizer: str, limit: int = 400_000):
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.model, self.written = self.tokenizer.model, byte_characters()
        spec = json.loads(tokenizer)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, characters in CLASSES.items():
            pattern = pattern.replace(name, characters)
        self.split = re.compile(pattern)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, word: str) -> bytes:
        written = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.written)
        ids = [t.id for t in self.model.tokenize(written)]
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        if len(self) > self.limit:
            self.clear()
        if self._is_latin(text):
            return b"".join(map(self.__getitem__, self.split.findall(text.lower())))
        return b"".join(map(self._word, re.split("[ \t-\r]+", text)))

    def _is_latin(self, text: str) -> bool:
        """Whether lower case and composed forms are the same here as for each character alone."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return not any(s in text for s in self.special)

    def _word(self, word: str) -> bytes:
        if self._is_latin(word):
            return b"".join(map(self.__getitem__, self.split.findall(word.lower())))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One cache per worker process and tokenizer."""
    return WordIds(tokenizer)
