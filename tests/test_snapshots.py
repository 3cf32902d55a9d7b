"""Copies of a table compared with plain Python, odd rows included."""

import random

from wardflow.operators.snapshots import compare_copies

SCHEMA = "id long, name string, rate double, note string"


def by_hand(before, after):
    out = {}
    for key in {r[0] for r in before + after}:
        old, new = ({r for r in rows if r[0] == key} for rows in (before, after))
        if len(old) > 1 or len(new) > 1:
            out[str(key)] = ("ambiguous", (), None)
        elif old != new:
            a, b = (next(iter(x), None) for x in (old, new))
            change = "inserted" if a is None else "deleted" if b is None else "updated"
            differing = [c for c, x, y in zip(("id", "name", "rate", "note"), a, b) if x != y] if a and b else []
            out[str(key)] = (change, tuple(sorted(differing)), b)
    return out


def test_compare_copies(spark):
    draw = random.Random(3)

    def rows(n):
        return [(draw.randrange(60), draw.choice(["a", "A", "a ", None]), draw.choice([1.0, None]), draw.choice(["", None])) for _ in range(n)]

    shared = [(k, "same", 1.5, None) for k in range(100, 140)]
    before, after = rows(50) + shared, rows(50) + shared + shared[:5]
    got = compare_copies(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA), "id").collect()
    assert len({r.record_key for r in got}) == len(got)
    assert {r.record_key: (r.change, tuple(r.changed_columns), r.record and tuple(r.record)) for r in got} == by_hand(before, after)


def test_empty_copies(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert compare_copies(none, none, "id").count() == 0
    assert [r.change for r in compare_copies(none, one, "id").collect()] == ["inserted"]
    assert [r.change for r in compare_copies(one, none, "id").collect()] == ["deleted"]
