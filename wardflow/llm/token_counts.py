"""Token counts of whole texts, without writing their tokens down.

Byte-pair encoding has a property that makes counting cheap: the encoding of a
word, cut after any token, is the encoding of that prefix.  So each prefix has
one last token, which must be allowed to follow the last token of what comes
before it, and its count is one more than the count there.  The different
words of a batch are taken in alphabetical order, which walks their trie depth
first: what is known about a prefix serves all words that begin with it.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wardflow.llm.common import add_columns, read_table
from wardflow.llm.tokens import byte_characters, tokenizer_text

#: How the byte-level vocabulary splits text into words; a word takes the blank before it along.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Counts the tokens of words and texts for a byte-level byte-pair vocabulary.

    At most ``limit`` words, and as many pairs of tokens, are remembered.
    """

    def __init__(self, tokenizer: str, limit: int = 300_000):
        self.model, self.limit = Tokenizer.from_str(tokenizer).model, limit
        self.written, self.split = byte_characters(), regex.compile(SPLIT)
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        self.vocabulary = vocabulary.keys()
        self.longest: dict[str, int] = {}  # length of the longest token by its last two characters
        for token in vocabulary:
            self.longest[token[-2:]] = max(len(token), self.longest.get(token[-2:], 1))
        self.follows: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}

    def _may_follow(self, last: str, token: str) -> bool:
        """Whether ``last`` and ``token``, side by side, stay two tokens; an empty ``last`` is the word's start."""
        parts = [t.value for t in self.model.tokenize(last + token)]
        known = self.follows[last, token] = parts == ([last, token] if last else [token])
        return known

    def learn(self, words: set[str]) -> None:
        """Count the tokens of ``words`` in one walk over their trie."""
        if len(self.follows) > self.limit:
            self.follows.clear()
        vocabulary, follows, longest = self.vocabulary, self.follows, self.longest
        before, lasts, counts = "", [""], [0]
        for written, word in sorted((w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(self.written), w) for w in words):
            shared = 0
            for a, b in zip(before, written):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(written) + 1):
                reach = longest.get(written[end - 2 : end], 1) if end > 1 else 1
                for start in range(end - reach if end > reach else 0, end):
                    token = written[start:end]
                    if token in vocabulary:
                        fits = follows.get((lasts[start], token))
                        if fits or fits is None and self._may_follow(lasts[start], token):
                            lasts.append(token)
                            counts.append(counts[start] + 1)
                            break
            self.counts[word] = counts[-1]
            before = written

    def count_all(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        out = []
        for first in range(0, len(texts), 256):
            split = [self.split.findall(t) for t in texts[first : first + 256]]
            if len(self.counts) > self.limit:
                self.counts.clear()
            self.learn({w for words in split for w in words if w not in self.counts})
            out += [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]
        return out


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> TokenCounter:
    """One per worker process."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_pretokens``, the words as the vocabulary splits them, and ``n_tokens`` instead of the text.

    Null and empty texts have none.
    """
    added = T.StructType([T.StructField(c, T.LongType()) for c in ("n_pretokens", "n_tokens")])

    def compute(columns: list[list]) -> list[list]:
        counted = _counter(tokenizer).count_all([(t or b"").decode("utf-8", "replace") for t in columns[0]])
        return [list(c) for c in zip(*counted)] or [[], []]

    return add_columns(docs, [text_col], added, compute, [text_col])


def document_tokens(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document of the ``documents`` table has in the byte-level vocabulary of 50,257 ids."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    return count_tokens(docs, tokenizer_text(tokenizer_dir, "byte_bpe_50k.json"))
