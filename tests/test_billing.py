"""Invoices against their SQL, and price list lines against Python's decimal numbers and dates."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.compare import assert_same, duckdb_over
from wardflow.plans import billing, sql_text

# Lines made up for the test.
RATES = ["12.345", " +1.2e2\t", "1E-500", "-0.004", "-0.005", "99999999.994", "99999999.995", "1e400", "0e999", "", "12,5", "1 2", ".5", "5.", ".", "NaN", "١٢", None]
DAYS = ["2024-02-29", "2023-02-29", " 2024-01-01\n", "2024-1-1", "2024-01-01x", "", None]


def expected(line):
    rate, day, reasons = None, None, set()
    if line.daily_rate is None:
        reasons.add("nn_daily_rate")
    elif not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", line.daily_rate.strip(" \t\r\n")):
        reasons.add("type_daily_rate")
    else:
        given = Decimal(line.daily_rate.strip(" \t\r\n"))
        if abs(given) >= Decimal("99999999.995"):
            reasons.add("overflow_daily_rate")
        else:
            rate = given.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=2000))
            reasons |= {"chk_room_price"} if rate < 0 else set()
    if line.valid_from is not None:
        text = line.valid_from.strip(" \t\r\n")
        try:
            day = dt.date.fromisoformat(text if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else "none")
        except ValueError:
            reasons.add("type_valid_from")
    for column, longest in (("room_number", 10), ("room_type", 20)):
        value = getattr(line, column)
        reasons |= {f"nn_{column}"} if value is None else {f"len_{column}"} if len(value) > longest else set()
    if line.room_type not in (None, "General", "UCI", "Privada"):
        reasons.add("chk_room_type")
    return rate, day, sorted(reasons)


def check(spark, source, lines):
    got = {r.line_id: r for r in billing.load_text_price_list(spark, source).collect()}
    assert len(got) == len(lines)
    for line in lines:
        r = got[line.line_id]
        assert (r.daily_rate, r.valid_from, r.reasons) == expected(line), line
        assert r.accepted == (not r.reasons)


def test_odd_price_lines(spark):
    rows = [(i, "H-1", "UCI", rate, None) for i, rate in enumerate(RATES)]
    rows += [(100 + i, "H-1", "General", "1", day) for i, day in enumerate(DAYS)]
    rows += [(200, None, None, None, None), (201, "x" * 11, "y" * 21, "-1", "z")]
    lines = spark.createDataFrame(rows, "line_id long, room_number string, room_type string, daily_rate string, valid_from string")
    check(spark, {"price_list_lines": lines}, lines.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    check(spark, path, spark.read.parquet(f"{path}/price_list_lines.parquet").collect())
    assert_same(billing.stay_invoices(spark, path), duckdb_over(path), sql_text("stay_invoices"))
    assert_same(billing.ordered_room_availability(spark, path), duckdb_over(path), sql_text("ordered_room_availability"))
