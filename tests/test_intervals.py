"""As-of joins and merged periods equal a plain search, also with one group holding half of the rows."""

import datetime as dt
import random

import pytest

from wardflow.operators.intervals import as_of_join, merged_periods, overlapping_pairs
from wardflow.operators.ordering import running_max

DAY = dt.datetime(2023, 1, 1)


def hours(n):
    return None if n is None else DAY + dt.timedelta(hours=n)


def group(rng):
    return rng.choice((1, 1, 1, 2, 3, 4, None))


@pytest.mark.parametrize("seed", range(3))
def test_as_of_join(spark, seed):
    rng = random.Random(seed)
    changes = [(group(rng), rng.choice((None, *range(20))), i, f"c{i}") for i in range(60)]
    rows = [(i, group(rng), rng.randrange(25)) for i in range(300)]
    found = as_of_join(
        spark.createDataFrame(rows, "id int, room int, at int"), spark.createDataFrame(changes, "room int, since int, number int, name string"), "room", "at", "since", ["number"]
    )
    assert found.columns == ["id", "room", "at", "since", "number", "name"]
    wanted = []
    for i, room, at in rows:
        fits = [c for c in changes if c[0] == room is not None and (c[1] is None or c[1] <= at)]
        last = max(fits, key=lambda c: (-1 if c[1] is None else c[1], c[2]), default=(None,) * 4)
        wanted.append((i, room, at, *last[1:]))
    assert sorted(map(tuple, found.collect())) == wanted


@pytest.mark.parametrize("seed", range(3))
def test_merged_periods(spark, seed):
    rng = random.Random(seed)
    periods = []
    for _ in range(150):
        start = rng.randrange(400)
        periods.append((group(rng), hours(start), hours(rng.choice((start - 1, start, start + 1, start + 2, start + 9)))))
    periods += [(3, hours(390), None), (3, hours(500), hours(501)), (2, None, hours(3))]
    found = merged_periods(spark.createDataFrame(periods, "room int, s timestamp_ntz, e timestamp_ntz"), "room", "s", "e")
    wanted = []
    for room in (1, 2, 3, 4):
        taken = [any(r == room and s and s <= hours(h) and (e is None or hours(h) < e) for r, s, e in periods) for h in range(600)]
        for h in range(600):
            if taken[h] and not (h and taken[h - 1]):
                end = next((x for x in range(h, 600) if not taken[x]), None)
                wanted.append((room, hours(h), hours(end)))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == wanted


def test_running_max_splits_one_large_group(spark):
    rows = spark.range(3000).selectExpr("id", "(id * 7919) % 3001 AS value")
    both = running_max(running_max(rows, [rows.id], rows.value, "so_far"), [rows.id], rows.value, "before", include_self=False)
    top, seen = None, {r.id: r for r in both.collect()}
    for i in range(3000):
        assert seen[i].before == top
        top = max(top or 0, i * 7919 % 3001)
        assert seen[i].so_far == top


def rows_shuffled(df) -> int:
    """Run ``df`` and count the rows that its plan sent through shuffles."""
    df.collect()

    def below(plan) -> int:
        kind, rest = plan.getClass().getSimpleName(), plan.children()
        if kind == "AdaptiveSparkPlanExec":
            return below(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(rest.apply(i)) for i in range(rest.size()))

    return below(df._jdf.queryExecution().executedPlan())


def test_pairs_are_not_shuffled(spark):
    stays = [(i, 1, hours(i), hours(1000 + i)) for i in range(400)] + [(1000 + i, 2, hours(i), hours(i + 1)) for i in range(400)]
    pairs = overlapping_pairs(spark.createDataFrame(stays, "id int, room int, start timestamp_ntz, end timestamp_ntz"), "id", "room", "start", "end")
    assert rows_shuffled(pairs) < 12 * len(stays)
    expected = {(a, b, 1, hours(b)) for b in range(400) for a in range(b)}
    found = [tuple(r) for r in pairs.collect()]
    assert len(found) == len(expected) and set(found) == expected
