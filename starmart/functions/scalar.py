"""Column expressions used across the warehouse and text helpers.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never round-trip through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim leading and trailing blanks (spaces only); an empty result is NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def line_total(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Exact decimal product of an integer quantity and a decimal price.

    int x decimal(6,2) is decimal(17,2); NULL if either side is NULL.
    """
    return _col(quantity) * _col(price)


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_up_ratio(a: ColumnOrName, b: ColumnOrName, digits: int = 3, scale: int = 0) -> Column:
    """``a / b`` rounded half away from zero to ``digits`` decimals, computed exactly.

    ``a`` and ``b`` are integers or decimals with at most ``scale`` fractional
    digits. Both are lifted to whole units (times 10^scale), so the quotient is
    an integer division and never rounds twice, unlike rounding a double or a
    decimal division. NULL when either side is NULL or ``b`` is 0.
    """
    unit = 10**digits
    lift = 10**scale
    ai = (_col(a) * F.lit(lift)).cast("decimal(38,0)")
    bi = (_col(b) * F.lit(lift)).cast("decimal(38,0)")
    aa, bb = F.abs(ai), F.abs(bi)
    num = (aa * F.lit(2 * unit) + bb).cast("decimal(38,0)")
    den = (bb * F.lit(2)).cast("decimal(38,0)")
    # floor(num / den) without a rounded decimal quotient: subtract the exact
    # remainder first, so the division below has an integer result.
    whole = ((num - num % den) / den).cast("decimal(38,0)")
    sign = F.signum(ai) * F.signum(bi)
    return F.when(bi == 0, F.lit(None).cast("double")).otherwise(
        (whole.cast("double") * sign) / F.lit(float(unit))
    )


def fill_null(c: ColumnOrName, label: str) -> Column:
    """Replace NULL by a fixed label (``nvl``)."""
    return F.coalesce(_col(c), F.lit(label))


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Day of month, month and year of a date."""
    d = _col(c)
    return {"day": F.dayofmonth(d), "month": F.month(d), "year": F.year(d)}


def parse_date(c: ColumnOrName, pattern: str) -> Column:
    """Text to date with a Spark datetime pattern (``MM/dd/yyyy``, ``dd.MM.yyyy``); NULL if invalid."""
    return F.try_to_date(_col(c), pattern)


def month_label(c: ColumnOrName) -> Column:
    """The month of a date as 'MM-yyyy' text (sorts as text, not by time)."""
    return F.date_format(_col(c), "MM-yyyy")


def year_month_label(c: ColumnOrName) -> Column:
    """The month of a date as 'yyyy-MM' text, which sorts in time order."""
    return F.date_format(_col(c), "yyyy-MM")


def format_measure(c: ColumnOrName, mask: str) -> Column:
    """A measure as display text with a decimal mask such as '#.###' or '####'."""
    return F.call_function("format_number", _col(c), F.lit(mask))


def key_to_date(c: ColumnOrName) -> Column:
    """A yyyymmdd integer date key as a date; NULL if it is not a real calendar date."""
    k = _col(c)
    text = F.lpad(k.cast("string"), 8, "0")
    parsed = F.try_to_date(text, "yyyyMMdd")
    valid = (k >= 10000101) & (k <= 99991231) & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.when(valid, parsed)


def date_to_key(c: ColumnOrName) -> Column:
    """A date as a yyyymmdd integer key."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def shift_years_back(c: ColumnOrName, after: dt.date, years: int) -> Column:
    """Move dates later than ``after`` back by whole ``years``, keeping month and day."""
    d = _col(c)
    return F.when(d > F.lit(after), F.add_months(d, -12 * years)).otherwise(d)
