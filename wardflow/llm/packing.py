"""Best-fit packing: documents into as few training sequences as possible.

Documents are tokenized and cut into pieces that fit a sequence.  The pieces
are dealt into blocks of about equal size, whatever their keys, and each block
is packed on its own: first the longest pieces, each into the fullest sequence
that still has room, then a local search.  The search empties sparse sequences
by moving a piece into a fuller one, or by exchanging one or two pieces for a
shorter one there.  Every step raises the sum of squared fills, so it ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, slices
from wardflow.llm.tokens import tokenizer_text, word_ids
from wardflow.operators.runtime import materialize

SEQUENCE = 2048
#: Pieces that one task packs together. A block wastes at most a few sequences out of thousands.
BLOCK = 16_384


def cut_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE, with_ids: bool = False
) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document is the ids of its whole text and then id 0, so a null or empty
    text is one piece with one id.  ``ids`` are little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        for batch in slices(batches):
            texts, rows, ids = batch.column(1), [], []
            for row in range(len(texts)):
                whole = encode(texts[row].as_py() or "") + bytes(4)
                for piece, at in enumerate(range(0, len(whole), 4 * size)):
                    part = whole[at : at + 4 * size]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
            source, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(source)), pa.array(numbers[0], pa.int32()), *map(pa.array, numbers[1:])]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * with_ids, names)

    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """A sequence number for each piece, longest pieces first, each where the least room is left."""
    place, room = np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set if a sequence has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = open_rooms >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            left, at = size, len(room)
            room.append(size)
        place[i] = at
        room[at] = left - need
        if left > need:
            if not by_room[left - need]:
                open_rooms |= 1 << (left - need)
            by_room[left - need].append(at)
    return place


def _gifts(length: np.ndarray, own: np.ndarray) -> dict[int, tuple[int, ...]]:
    """Every total of one or two of the pieces ``own``, with pieces that make it up.

    Pieces of equal length are alike, so two of each length stand for all; as the
    lengths of a sequence add up to its size at most, few lengths differ.
    """
    alike: dict[int, list[int]] = {}
    for i in own.tolist():
        alike.setdefault(int(length[i]), []).append(i)
    some = [(n, i) for n, members in alike.items() for i in members[:2]]
    pairs = {a + b: (i, j) for k, (a, i) in enumerate(some) for b, j in some[k + 1 :]}
    return pairs | {n: (i,) for n, i in some}


def improve(lengths: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """``place`` after moving and exchanging pieces between sequences that are not full, the sparsest first."""
    place = place.copy()
    fill = np.bincount(place, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // size)
    count = len(fill)
    loose = np.flatnonzero(fill[place] < size)  # pieces in sequences that are not full
    if count <= least or not len(loose):
        return place
    length, home = lengths[loose], place[loose]
    for donor in np.argsort(fill, kind="stable").tolist():
        if count <= least or fill[donor] == size:
            break
        while fill[donor]:
            own = np.flatnonzero(home == donor)
            other = (fill[home] >= fill[donor]) & (home != donor)
            room = size - fill[home]
            best = None
            for amount, given in sorted(_gifts(length, own).items(), reverse=True):
                # Into free room as it is, or for a shorter piece that makes room.
                free = np.where(other & (room >= amount), room, size + 1)
                at = int(free.argmin())
                if free[at] <= size:
                    best = (given, home[at], None)
                    break
                gain = np.where(other & (length < amount) & (amount - length <= room), amount - length, 0)
                at = int(gain.argmax())
                if gain[at] and (best is None or gain[at] > best[3]):
                    best = (given, home[at], at, gain[at])
            if best is None:
                break
            given, to, taken = best[:3]
            moved = int(length[list(given)].sum()) - (int(length[taken]) if taken is not None else 0)
            home[list(given)] = to
            if taken is not None:
                home[taken] = donor
            fill[donor] -= moved
            fill[to] += moved
        count -= fill[donor] == 0
    place[loose] = home
    return place


def pack(pieces: DataFrame, size: int = SEQUENCE, block: int = BLOCK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps.

    ``pieces`` needs a ``length`` from 1 to ``size`` and is computed once.
    Columns called ``sequence_id`` or ``offset`` are replaced.  Only numbers
    and lengths go to the tasks that pack; the places are joined to the rest.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()))
    blocks = -(-pieces.count() // block) or 1
    dealt = pieces.select("__row", "length", (F.col("__row") % blocks).alias("__block"))

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        place = improve(lengths, best_fit(lengths, size), size)
        order = np.argsort(place, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(place[order]) > 0]
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        number = table.column("__block").to_numpy() * (1 << 32) + place
        return pa.table({"__row": table.column("__row"), "sequence_id": number, "offset": offset})

    places = dealt.groupBy("__block").applyInArrow(run, "__row long, sequence_id long, offset long")
    return pieces.join(places, "__row").drop("__row")


def packed_documents(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of the ``documents`` table as pieces of packed sequences of at most 2048 ids."""
    return pack(cut_documents(read_table(spark, source, "documents"), tokenizer_text(tokenizer_dir, "word_bpe_49k.json")))
