"""Prefix tree of conversations: which openings conversations share, and what storing them once saves.

A turn gets an id of 16 bytes, so a conversation is a string of bytes and an
opening of d turns is its first 16 d bytes.  Conversations are sorted by that
string over all tasks, and each task puts slices of its part into an adaptive
radix tree.  Only byte depths between two turns are nodes of the result.

An opening that reaches over the edge of a slice is counted in each slice and
added up afterwards.  So that nothing counts twice, a slice knows how many
turns its first and last conversation share with their neighbours outside.
These openings lie on two paths per slice, and one conversation that a third
of all others repeat is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import sized
from wardflow.operators.runtime import default_parallelism, materialize

WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"

#: A slice ends at so many conversations, or so many bytes of them.
SLICE_ROWS, SLICE_BYTES = 20_000, 1 << 25


class Branches:
    """Children by one byte, in a layout that grows: sorted lists of 4 and 16, an index into 48 places, 256 places."""

    __slots__ = ("index", "places", "room")

    def __init__(self):
        self.room, self.index, self.places = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.room <= 16:
            at = self.index.find(byte)
            return self.places[at] if at >= 0 else None
        if self.room == 48:
            at = self.index[byte]
            return self.places[at - 1] if at else None
        return self.places[byte]

    def put(self, byte: int, child: Node) -> None:
        """Add a child for a byte that has none."""
        if self.room < 256 and len(self.places) == self.room:
            self._grow()
        if self.room <= 16:
            at = sum(b < byte for b in self.index)
            self.index.insert(at, byte)
            self.places.insert(at, child)
        elif self.room == 48:
            self.places.append(child)
            self.index[byte] = len(self.places)
        else:
            self.places[byte] = child

    def _grow(self) -> None:
        known = list(self)
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.index, self.places = bytearray(256), []
        elif self.room == 256:
            self.index, self.places = bytearray(), [None] * 256
        if self.room > 16:
            for byte, child in known:
                self.put(byte, child)

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        if self.room <= 16:
            return zip(self.index, self.places)
        if self.room == 48:
            return ((b, self.places[at - 1]) for b, at in enumerate(self.index) if at)
        return ((b, child) for b, child in enumerate(self.places) if child is not None)


class Node:
    """The bytes that lead here from the parent's branch, the rows that end here, and the branches."""

    __slots__ = ("path", "rows", "branches")

    def __init__(self, path: bytes = b"", rows: list[int] | None = None):
        self.path, self.rows, self.branches = path, rows or [], Branches()


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, row: int) -> None:
    """Put ``row`` under ``key``, cutting a compressed path where the key leaves it."""
    node, at = root, 0
    while True:
        same = shared_length(node.path, key[at : at + len(node.path)])
        if same < len(node.path):
            below = Node(node.path[same + 1 :], node.rows)
            below.branches, branch = node.branches, node.path[same]
            node.path, node.rows, node.branches = node.path[:same], [], Branches()
            node.branches.put(branch, below)
        at += same
        if at == len(key):
            node.rows.append(row)
            return
        child = node.branches.get(key[at])
        if child is None:
            node.branches.put(key[at], Node(key[at + 1 :], [row]))
            return
        node, at = child, at + 1


def _openings(key: bytes, turns: int) -> list[bytes]:
    """A name for each opening of ``key`` of 0 to ``turns`` turns."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for d in range(turns):
        digest.update(key[d * WIDTH : (d + 1) * WIDTH])
        names.append(digest.digest())
    return names if turns >= 0 else []


PARTS = (
    "opening binary, parent_opening binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, ends array<long>"
)


def slice_nodes(keys: list[bytes], convs: list[int], words: list[list[int]], before: int, after: int) -> list[list]:
    """The nodes of one slice of sorted conversations, as rows of ``PARTS``.

    ``before`` and ``after`` are the numbers of turns that the first and the
    last conversation share with their neighbours outside, -1 if there is no
    neighbour.  Nodes up to there have an ``opening`` to be added up by; each
    is the own node of the first slice that has it, and a leaf at most of the last.
    """
    root = Node()
    for row, key in enumerate(keys):
        insert(root, key, row)
    order, last_row = [(root, -1, 0, None)], len(keys) - 1
    for at, (node, _, end, _) in enumerate(order):  # the list grows while it is read
        order.extend((child, end, end + 1 + len(child.path), at) for _, child in node.branches)
    first_names, last_names = _openings(keys[0], before), _openings(keys[-1], after)
    sums: list[list | None] = [None] * len(order)
    out: list[list] = []
    own: list[bool] = []
    for at in range(len(order) - 1, -1, -1):
        node, start, end, parent = order[at]
        ids = [convs[r] for r in node.rows]
        n, conv, first, last, leaves, gross, once, tops = sums[at] or [0, None, last_row, 0, 0, 0, 0, []]
        sums[at] = None
        if ids:
            n, first, last = n + len(ids), min(first, node.rows[0]), max(last, node.rows[-1])
            conv = min(ids) if conv is None else min(conv, *ids)
        for depth in range(end // WIDTH, start // WIDTH, -1):
            seen, goes_on = first == 0 and depth <= before, last == last_row and depth <= after
            size = words[first][depth - 1] if depth else 0
            leaves += not tops and not goes_on
            gross, once = gross + n * size, once + size * (not seen)
            name = first_names[depth] if seen else last_names[depth] if goes_on else None
            for child in tops:
                out[child][1] = name
                out[child][4] = None if name else conv
            out.append([name, None, depth, conv, None, n, sum(own[c] for c in tops), leaves, gross - once, ids if depth * WIDTH == end else []])
            own.append(not seen)
            tops = [len(out) - 1]
        if parent is not None:
            to = sums[parent]
            if to is None:
                sums[parent] = [n, conv, first, last, leaves, gross, once, tops]
            else:
                to[:7] = to[0] + n, min(to[1], conv), min(to[2], first), max(to[3], last), to[4] + leaves, to[5] + gross, to[6] + once
                to[7] += tops
    return out


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``key`` and the words of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.sha2(F.concat(F.sha2(role, 256), text), 256), 1, 2 * WIDTH)
    one = F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select("conv_id", one.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    listed = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.words").alias("words")
    )


def _shared_outside(placed: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part: how many turns its first and last conversation share with the parts around it.

    There are as many rows here as parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("last").to_pylist(), batch.column("next").to_pylist())
            shared = [-1 if b is None else shared_length(a, b) // WIDTH for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(shared, pa.int64())], ["part", "shared"])

    edges = placed.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    following = edges.select("part", "last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    found, before, at = sorted(tuple(r) for r in following.mapInArrow(run, "part int, shared long").collect()), -1, {}
    for part, after in found:
        at[part] = (before, after)
        before = after
    return at


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The openings that the conversations of ``turns`` (``conv_id, turn, role, text``) have, and where each conversation ends.

    The first table has a row per distinct opening of ``depth`` turns, the
    empty one included: ``conv_id``, its smallest member, which with
    ``depth`` names it; ``parent_conv_id``, that of the opening one turn
    shorter; ``n_convs`` members; ``n_children``; ``n_leaves``, openings at or
    below it that no conversation continues; ``saved_tokens``, the words that
    storing each turn at or below it once saves.  The second lists, by the same
    name, the ids of the conversations that end there, in ascending runs.

    Turns are ordered by number, null first, and turns of the same number by
    the hash of their content; repeated rows are repeated turns.  Null roles and texts count as
    empty, rows without ``conv_id`` are left out.  Ids in ``conversations``
    that have no turns end at the empty opening.  No rows give no openings.
    """
    spark = turns.sparkSession
    keys = _keys(turns, conversations)
    sorted_keys = keys.repartitionByRange(default_parallelism(spark), "key", "conv_id").sortWithinPartitions("key", "conv_id")
    placed = materialize(sorted_keys.withColumn("part", F.spark_partition_id()))
    outside = _shared_outside(placed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[list, list, list] = ([], [], [])
        size, before, after = 0, -1, -1

        def nodes(after: int) -> Iterator[pa.RecordBatch]:
            rows = slice_nodes(*kept, before, after)
            for start in range(0, len(rows), 10_000):
                columns = zip(*rows[start : start + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            for key, conv, words, part in zip(*(batch.column(c).to_pylist() for c in ("key", "conv_id", "words", "part"))):
                if not kept[0]:
                    before, after = outside[part]
                elif len(kept[0]) == SLICE_ROWS or size > SLICE_BYTES:
                    shared = shared_length(kept[0][-1], key) // WIDTH
                    yield from nodes(shared)
                    kept, size, before = ([], [], []), 0, shared
                for column, value in zip(kept, (key, conv, words)):
                    column.append(value)
                size += len(key)
        if kept[0]:
            yield from nodes(after)

    names = [c.split()[0] for c in PARTS.split(", ")]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.list_(pa.int64())]
    parts = materialize(placed.mapInArrow(run, PARTS))
    whole, cut = parts.filter("opening IS NULL"), parts.filter("opening IS NOT NULL")
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = materialize(
        cut.groupBy("opening", "parent_opening", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in figures))
    )
    known = sized(joined.select(F.col("opening").alias("name"), F.col("conv_id").alias("first_conv")))
    columns = ("conv_id", "depth", "parent_conv_id", *figures)
    under_cut = whole.select(*joined.columns).filter("parent_opening IS NOT NULL").unionByName(joined.filter("depth > 0"))
    nodes = (
        whole.filter("parent_opening IS NULL").select(*columns)
        .unionByName(under_cut.join(known, F.col("parent_opening") == F.col("name")).withColumnRenamed("first_conv", "parent_conv_id").select(*columns))
        .unionByName(joined.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    )
    runs = F.size("ends") > 0
    ends = whole.filter(runs).select("conv_id", "depth", "ends").unionByName(
        cut.filter(runs).join(known, F.col("opening") == F.col("name")).select(F.col("first_conv").alias("conv_id"), "depth", "ends")
    )
    return nodes, ends


def ending_digests(ends: DataFrame) -> DataFrame:
    """A digest of the ids that end at each node: SHA-256 of them in ascending order, joined by commas.

    The runs of a node are read one after the other, so a node's ids are never in memory together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])

    placed = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0])
    return placed.select("conv_id", "depth", "ends").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_tree`` with a digest of the conversations that end at each."""
    nodes, ends = prefix_tree(turns, conversations)
    digests = nodes.join(ending_digests(ends), ["conv_id", "depth"], "left")
    return digests.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
