"""Text expressions: names, email domains and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL, parts copied unchanged."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def email_domain(email) -> Column:
    """Everything after the first ``@``: ``a@b@c`` gives ``b@c``, ``a@`` gives ``''``, no ``@`` gives NULL."""
    e = _col(email)
    pos = F.instr(e, "@")
    return F.when(pos > 0, e.substr(pos + F.lit(1), F.length(e)))


def normalized_email_domain(email) -> Column:
    """Domain of the trimmed, lower-cased email; NULL when there is no ``@`` or nothing after it."""
    d = email_domain(F.lower(F.trim(_col(email))))
    return F.when(d != "", d)


def letter_words(text) -> Column:
    """Distinct lower-cased words of a text, a word being a maximal run of Unicode letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(text)), F.lit(r"\p{L}+"), 0))
