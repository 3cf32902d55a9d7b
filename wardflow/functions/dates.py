"""Date and time expressions.

All arithmetic is exact integer arithmetic on microseconds or calendar months,
so results match a row-by-row reading of the rule and stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = dt.date(1970, 1, 1)

# Age group labels: paediatric (below 18), adult (18 to 65), elderly at risk (above 65).
PEDIATRIC, ADULT, ELDERLY = "Pediátrico", "Adulto", "Tercera Edad (Riesgo)"


def local_ts(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, ignoring any time zone.

    Spark's own timestamp differences resolve local times through the session
    time zone, so a stay starting inside a daylight-saving gap would shift by
    an hour; counting days and clock fields keeps the arithmetic exact.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(EPOCH)).cast("bigint")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * MICROS_PER_DAY + clock + seconds


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return epoch_micros(end) - epoch_micros(start)


def _whole_units(start, end, unit: int) -> Column:
    q = micros_between(start, end) / F.lit(unit)
    # Truncate toward zero for either sign.
    return F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)).cast("bigint")


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (47h is 1, -24h is -1)."""
    return _whole_units(start, end, MICROS_PER_DAY)


def whole_hours(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return _whole_units(start, end, MICROS_PER_HOUR)


def hours_between(start, end) -> Column:
    """Elapsed hours as a fraction (double)."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def age_years(birth, as_of) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    Born 2004-02-29 is 18 on 2023-02-28 and 19 on 2023-03-01.  A birth after
    ``as_of`` gives minus the completed years counted the other way.
    """
    b, a = _col(birth).cast("date"), _col(as_of).cast("date")
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    # A month counts once its day of month is reached; 28 February does not reach the 29th.
    forward_short = F.dayofmonth(a) < F.dayofmonth(b)
    backward_short = F.dayofmonth(b) < F.dayofmonth(a)
    full_months = (
        F.when(months > 0, months - F.when(forward_short, 1).otherwise(0))
        .when(months < 0, months + F.when(backward_short, 1).otherwise(0))
        .otherwise(0)
    )
    years = F.when(full_months >= 0, F.floor(full_months / 12)).otherwise(-F.floor(-full_months / 12))
    return years.cast("int")


def age_group(age) -> Column:
    """Label an age: below 18 paediatric, 18 to 65 inclusive adult, else elderly at risk."""
    a = _col(age)
    return F.when(a < 18, F.lit(PEDIATRIC)).when(a.between(18, 65), F.lit(ADULT)).otherwise(F.lit(ELDERLY))


def month_start(ts) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_name(ts) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(ts), "MMMM")
