"""Column functions against plain-Python versions of the same rules, on many random cases."""

import datetime as dt
import random
from decimal import Decimal

from wardflow.functions import age_years, email_domain, format_currency, hours_between, whole_days, whole_hours

N = 3000


def _trunc(x: float) -> int:
    return int(x)


def _age(birth: dt.date, at: dt.date) -> int:
    if at >= birth:
        return at.year - birth.year - ((at.month, at.day) < (birth.month, birth.day))
    return -(birth.year - at.year - ((birth.month, birth.day) < (at.month, at.day)))


def _currency(x: Decimal) -> str:
    body = f"{abs(x):,.2f}"
    if body.startswith("0."):
        body = body[1:]
    return ("-" if x < 0 else "") + "$" + body


def test_time_differences(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(N):
        s = base + dt.timedelta(microseconds=rng.randint(0, 4 * 365 * 86400 * 10**6))
        e = s + dt.timedelta(microseconds=rng.randint(-40 * 86400 * 10**6, 40 * 86400 * 10**6))
        if i % 10 == 0:
            e = s + dt.timedelta(days=rng.randint(-5, 5))
        rows.append((i, s, e))
    df = spark.createDataFrame(rows, "i long, s timestamp_ntz, e timestamp_ntz")
    got = {
        r.i: (r.d, r.h, r.f)
        for r in df.select(
            "i", whole_days("s", "e").alias("d"), whole_hours("s", "e").alias("h"), hours_between("s", "e").alias("f")
        ).collect()
    }
    for i, s, e in rows:
        secs = (e - s) / dt.timedelta(seconds=1)
        assert got[i][0] == _trunc(secs / 86400)
        assert got[i][1] == _trunc(secs / 3600)
        assert abs(got[i][2] - secs / 3600) < 1e-6


def test_ages(spark):
    rng = random.Random(12)
    rows = []
    for i in range(N):
        b = dt.date(1920, 1, 1) + dt.timedelta(days=rng.randint(0, 110 * 365))
        a = dt.date(1990, 1, 1) + dt.timedelta(days=rng.randint(0, 50 * 365))
        if i % 7 == 0:
            b = dt.date(rng.choice([2000, 2004, 2008]), 2, 29)
            a = dt.date(rng.randint(2001, 2030), rng.choice([2, 3]), rng.choice([1, 28]))
        rows.append((i, b, a))
    df = spark.createDataFrame(rows, "i long, b date, a date")
    got = {r.i: r.age for r in df.select("i", age_years("b", "a").alias("age")).collect()}
    for i, b, a in rows:
        assert got[i] == _age(b, a), (b, a)


def test_currency_and_domains(spark):
    rng = random.Random(13)
    rows = []
    for i in range(N):
        cents = rng.choice([0, rng.randint(-10**6, 10**6), rng.randint(0, 10**13)])
        text = rng.choice([None, "", "a@b", "a@b@c", "@x", "x@", "plain", f"n{i}@EXAMPLE.com "])
        rows.append((i, Decimal(cents).scaleb(-2), text))
    df = spark.createDataFrame(rows, "i long, m decimal(20,2), t string")
    got = {r.i: (r.c, r.d) for r in df.select("i", format_currency("m").alias("c"), email_domain("t").alias("d")).collect()}
    for i, m, t in rows:
        assert got[i][0] == _currency(m)
        expected = None if t is None or "@" not in t else t.split("@", 1)[1]
        assert got[i][1] == expected
