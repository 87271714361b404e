"""Text expressions: Unicode trimming, LIKE patterns, row labels and the
Polish display labels for prices, dates and seats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatflow.schemas import MONEY_SUM

# Leading or trailing white space as JavaScript's trim sees it: every Unicode
# white-space character plus the zero-width no-break space.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"

# Polish month names in the genitive case, January to December.
MONTHS_GENITIVE = ["stycznia", "lutego", "marca", "kwietnia", "maja", "czerwca",
                   "lipca", "sierpnia", "września", "października", "listopada", "grudnia"]

FREE_LABEL = "Darmowe"
CURRENCY_SUFFIX = " zł"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` strips only spaces)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for null or the empty string."""
    c = col_(c)
    return c.isNull() | (c == "")


def like_contains(text: Column, term: Column) -> Column:
    """``text LIKE '%' || term || '%'`` where ``%`` and ``_`` in the term stay
    wildcards and a backslash is an ordinary character."""
    escaped = F.replace(term, F.lit("\\"), F.lit("\\\\"))
    # a plain term needs no pattern, which would be compiled for every pair
    plain = ~term.contains("%") & ~term.contains("_")
    return F.when(plain, text.contains(term)).otherwise(F.like(text, F.concat(F.lit("%"), escaped, F.lit("%"))))


def _label_thresholds(max_letters: int = 7) -> list[int]:
    """Largest row number that still fits in 1, 2, ... letters."""
    out, total = [], 0
    for k in range(1, max_letters + 1):
        total += 26 ** k
        out.append(total)
    return out


def row_label(n: Column | str) -> Column:
    """Row label in bijective base 26: 1 is A, 26 Z, 27 AA, 703 AAA.

    A label of ``L`` letters numbers its rows from ``first = 1 + 26 + ... +
    26^(L-1)``; ``n - first`` written in base 26 with letters for digits and
    padded to ``L`` places is the label.
    """
    n = col_(n).cast("bigint")
    thresholds = _label_thresholds()
    letters = F.lit(len(thresholds))
    first = F.lit(thresholds[-2] + 1)
    for k in range(len(thresholds), 0, -1):
        letters = F.when(n <= thresholds[k - 1], F.lit(k)).otherwise(letters)
        first = F.when(n <= thresholds[k - 1], F.lit(thresholds[k - 2] + 1 if k > 1 else 1)).otherwise(first)
    digits = F.conv((n - first).cast("string"), 10, 26)
    padded = F.lpad(digits, letters, "0")
    label = F.translate(padded, "0123456789ABCDEFGHIJKLMNOP", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(n >= 1, label)


def money_label(amount: Column | str) -> Column:
    """``Darmowe`` for 0, else two decimals with a decimal comma, no digit
    grouping, then `` zł`` (``1234,50 zł``, ``-5,00 zł``)."""
    a = col_(amount)
    text = F.replace(a.cast(MONEY_SUM).cast("string"), F.lit("."), F.lit(","))
    return F.when(a == 0, F.lit(FREE_LABEL)).otherwise(F.concat(text, F.lit(CURRENCY_SUFFIX)))


def date_pl(d: Column | str) -> Column:
    """Polish long date: day without leading zero, genitive month, year."""
    d = col_(d)
    months = F.array(*[F.lit(m) for m in MONTHS_GENITIVE])
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"),
                       F.element_at(months, F.month(d)),
                       F.lpad(F.year(d).cast("string"), 4, "0"))


def seat_line(sector: Column | str, row: Column | str, number: Column | str) -> Column:
    """Long Polish seat line: ``Sektor A, rząd B, miejsce 3``."""
    return F.concat(F.lit("Sektor "), col_(sector), F.lit(", rząd "), col_(row),
                    F.lit(", miejsce "), col_(number).cast("string"))


def seat_code(sector: Column | str, row: Column | str, number: Column | str) -> Column:
    """Compact seat label ``A-B-3`` used by the ledger and door lists."""
    return F.concat_ws("-", col_(sector), col_(row), col_(number).cast("string"))


def badge(available: Column | str) -> Column:
    """Availability badge: ``bad`` at 0 free seats, ``warn`` for 1-4, ``ok`` from 5."""
    a = col_(available)
    return F.when(a <= 0, "bad").when(a <= 4, "warn").otherwise("ok")
