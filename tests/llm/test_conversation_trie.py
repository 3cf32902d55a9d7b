"""Openings and their figures equal those of a plain count over all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from wardflow.llm import conversation_trie
from wardflow.llm.conversation_trie import Branches, Node, insert, shared_openings

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def plainly(conversations):
    """``conversations``: id to list of (role, text)."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode().split()) if path else 0
    return sorted(
        (min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p], sha(ends[p]))
        for p, convs in members.items()
    )


# Made up for the test: short chats that often begin alike.
def chats(n, seed):
    rng = random.Random(seed)
    made = {c: [(("user", "assistant")[t % 2], "word " * rng.choice((0, 1, 2)) + rng.choice("ab")) for t in range(rng.randint(0, 5))] for c in range(n)}
    made[n] = [("user", "long one")] + [("assistant", f"turn {t}") for t in range(400)]
    made[n + 1] = made[n][:200]
    made |= {n + 2 + k: [("user", "very common"), ("assistant", "yes")] for k in range(n // 2)}
    return made


@pytest.mark.parametrize("rows", [3, 20_000])
def test_openings_equal_a_plain_count(spark, monkeypatch, rows):
    monkeypatch.setattr(conversation_trie, "SLICE_ROWS", rows)
    wanted = chats(300, rows)
    turns = [(c, t, role, text) for c, turns in wanted.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    found = shared_openings(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in wanted], "conv_id long"))
    got = [
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect()
    ]
    assert sorted(got, key=str) == sorted(plainly(wanted), key=str)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, None, "a"), (1, 3, "user", None), (2, 0, "", "a"), (2, 0, "", "a"), (None, 0, "user", "left out")]
    found = {(r.conv_id, r.depth): r.n_convs for r in shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (2, 2): 1}
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_branches_keep_their_children_while_they_grow():
    branches, order = Branches(), random.Random(2).sample(range(256), 256)
    nodes = {}
    for n, byte in enumerate(order, 1):
        branches.put(byte, nodes.setdefault(byte, Node()))
        assert branches.room == next(size for size in (4, 16, 48, 256) if size >= n)
        assert all(branches.get(b) is nodes.get(b) for b in range(256))
        assert dict(branches) == nodes


def test_paths_are_compressed():
    root = Node()
    for row, key in enumerate((b"aaaa", b"aaab", b"aa")):
        insert(root, key, row)
    top = root.branches.get(ord("a"))
    assert (top.path, top.rows, top.branches.get(ord("a")).path) == (b"a", [2], b"")
