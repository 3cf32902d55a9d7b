"""SentencePiece encoding and decoding of whole texts, long ones in chunks.

No piece of the vocabulary reaches across the start of a word, and pieces grow
by merging neighbours, so nothing merges across two characters that stand side
by side in no piece.  A text may be cut at both kinds of places, and the ids of
its chunks, one after the other, are the ids of the text.  Long documents
therefore become several rows, which are encoded and decoded independently of
each other and in bounded memory, also where they have no blanks.  Each
distinct word is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardflow.llm.common import read_table, slices

#: Characters after which a text is cut at the next place between two words.
CHUNK = 65_536
#: Characters in which a blank between two words is looked for before a text is cut elsewhere.
NEAR = 1_024
BLANK = "▁"  # what the vocabulary writes for a blank
LINE_FEED = "\n"  # stands in no piece together with another character
BETWEEN = re.compile(rf"(?<=[^ {BLANK}]) (?=[^ {BLANK}])")  # a single blank between two words


def model_bytes(folder: str | None, name: str) -> bytes:
    """The content of a model file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _processor(model: bytes) -> SentencePieceProcessor:
    """One per worker process; refuses a vocabulary whose pieces span words, as texts could not be cut then."""
    processor = SentencePieceProcessor(model_proto=model)
    if any(re.search(f"[^{BLANK}]{BLANK}", processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("the vocabulary has pieces that span words")
    if any(LINE_FEED in processor.id_to_piece(i) for i in range(processor.get_piece_size())):
        raise ValueError("the vocabulary has pieces with line feeds")
    return processor


@lru_cache(maxsize=1)
def neighbours(model: bytes) -> frozenset[str]:
    """All pairs of characters that stand side by side in a piece."""
    processor = _processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not processor.is_byte(i) and not processor.is_control(i))
    return frozenset(piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1))


def _split(text: str) -> list[str]:
    """``text`` without the single blanks between its words."""
    plain = "  " not in text and BLANK not in text and text.strip(" ") == text
    return text.split(" ") if plain else BETWEEN.split(text)


class _WordIds:
    """The ids of words as little-endian 32-bit integers; about ``limit`` words are remembered."""

    def __init__(self, processor: SentencePieceProcessor, limit: int = 400_000):
        self.processor, self.limit, self.known = processor, limit, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each of ``texts``; words not seen before are encoded together."""
        if len(self.known) > self.limit:
            self.known = {}
        split = [_split(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.known[word] = struct.pack(f"<{len(ids)}i", *ids)
        done = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 40:
                del self.known[word]
        return done


@lru_cache(maxsize=1)
def _word_ids(model: bytes) -> _WordIds:
    return _WordIds(_processor(model))


@lru_cache(maxsize=1)
def _plain_pieces(model: bytes) -> dict[int, str]:
    """The text of every piece that means the same wherever it stands: all but control pieces and bytes of longer characters."""
    processor, plain = _processor(model), {}
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            if int(piece[1:-1], 16) < 128:
                plain[i] = chr(int(piece[1:-1], 16))
        elif not processor.is_control(i) and not processor.is_unknown(i):
            plain[i] = piece.replace(BLANK, " ")
    return plain


def _decoded(ids: list[int], model: bytes) -> str:
    try:
        return "".join(map(_plain_pieces(model).__getitem__, ids)).removeprefix(" ")
    except KeyError:
        return _processor(model).decode(ids)


def _place_to_cut(text: str, start: int, together: frozenset[str]) -> tuple[int, int] | None:
    """Where a chunk that reaches to ``start`` or further may end, and where the next one then begins."""
    if m := BETWEEN.search(text, start, start + NEAR):
        return m.span()
    for k in range(start, len(text)):
        pair = text[k - 1 : k + 1]
        if pair not in together and " " not in pair and BLANK not in pair:
            return k, k
        if pair[1] == " " and BETWEEN.match(text, k):
            return k, k + 1
    return None


def cut(text: str, together: frozenset[str], size: int = CHUNK) -> list[tuple[str, str]]:
    """``text`` in parts of at least ``size`` characters, but for the last, each after what stood before it: a blank or nothing.

    ``together`` are the pairs of characters between which no cut is allowed.
    A text that has no other pairs stays whole.
    """
    parts, at, before = [], 0, ""
    while len(text) - at > size and (place := _place_to_cut(text, at + size, together)):
        parts.append((before, text[at : place[0]]))
        before, at = text[slice(*place)], place[1]
    return [*parts, (before, text[at:])]


def encode(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", size: int = CHUNK, check: bool = False
) -> DataFrame:
    """One row per chunk: the document's id, ``chunk`` from 0, ``before``, its ``text`` and its ``ids``.

    ``before`` is what stood between the chunk and the one before it: a blank or nothing.

    A null or empty text is one chunk without ids.  The ids of a document's
    chunks in order are the ids of its text.  With ``check``, the ids are
    decoded again at once, and ``restored``, whether they give the chunk's
    text back, takes the place of ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(model)
        line_feed = len(_processor(model).encode(LINE_FEED))
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            parts = [(row, k, *part) for row, text in enumerate(texts) for k, part in enumerate(cut(text, neighbours(model), size))]
            rows, chunks, before, texts = zip(*parts)
            # A text is encoded as if a blank stood before it; where there was none, a line feed keeps it off.
            inside = [k > 0 and not b for k, b in zip(chunks, before)]
            packed = [np.frombuffer(ids, "<i4") for ids in words.encode([LINE_FEED * i + text for i, text in zip(inside, texts)])]
            packed = [ids[line_feed * i :] for i, ids in zip(inside, packed)]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(packed)))
            if check:
                shown = pa.array([_decoded(i.tolist(), model) == text.replace(BLANK, " ") for i, text in zip(packed, texts)])
            else:
                shown = pa.array(texts, pa.string())
            columns = [batch.column(0).take(pa.array(rows)), pa.array(chunks, pa.int32()), pa.array(before), shown, ids]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "chunk", "before", "restored" if check else "text", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    shown = "restored boolean" if check else "text string"
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, chunk int, before string, {shown}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ``ids`` of each row stand for.

    The texts of a document's chunks, each after its ``before``, are its text; only the
    character that stands for a blank in the vocabulary comes back as one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [_decoded(ids or [], model) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")


def document_pieces(spark: SparkSession, source: str, model_dir: str | None = None) -> DataFrame:
    """All documents of the ``documents`` table encoded and decoded again, chunk by chunk.

    Per chunk: the number of ids, the ids, and whether they give the text back.
    """
    encoded = encode(read_table(spark, source, "documents"), model_bytes(model_dir, "piece_bpe_32k.model"), check=True)
    return encoded.select("doc_id", "chunk", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
