"""Column expressions that turn raw archive text into typed values.

Fire agencies deliver every field as text.  These helpers parse that text the
same way everywhere, with built-in Spark expressions only, so they stay inside
whole-stage code generation and behave identically with ANSI mode on or off.

* ``num(x)``   trimmed text of an optional sign, digits, an optional point and
  digits (at least one digit) read as a double; anything else is null.
* ``to_int(x)`` ``num(x)`` truncated toward zero, null when it does not fit an int.
* ``to_float(x)`` ``num(x)`` as a 32-bit float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign and at least one digit.  (\z is the very end; $ would
# also match before a final line break.)
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Discovery and containment times: three or four digits, HHmm or Hmm.
HHMM_PATTERN = r"^[0-9]{3,4}\z"
# Julian day number of 1970-01-01 00:00 (the Julian day starts at noon).
UNIX_EPOCH_JULIAN_DAY = 2440587.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c) -> Column:
    """True when the value is null or empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def tidy(c) -> Column:
    """Trimmed text, with empty text turned into null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def num(c) -> Column:
    """Parse decimal text as a double; null unless it is a plain decimal number."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def num_decimal(c) -> Column:
    """``num`` as an exact decimal(38, 10), for sums that must not depend on order."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,10)"))


def to_int(c) -> Column:
    """``num`` truncated toward zero; null when unparseable or out of int range."""
    # Casting a double to int truncates toward zero; try_cast gives null out of range.
    return num(c).try_cast("int")


def to_float(c) -> Column:
    """``num`` as a 32-bit float, parsed straight from the text."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("float"))


def julian_to_date(c) -> Column:
    """Julian day number text (``2453403.5``) to a calendar date."""
    days = F.floor(num(c) - F.lit(UNIX_EPOCH_JULIAN_DAY))
    ok = days.between(-700000, 2900000)
    return F.when(ok, F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))


def hhmm_minutes(c) -> Column:
    """Minutes after midnight from ``HHmm`` or ``Hmm`` text; null when invalid."""
    t = F.trim(_col(c))
    length = F.length(t)
    hh = F.substring(t, 1, 2).try_cast("int")
    hh = F.when(length == 3, F.substring(t, 1, 1).try_cast("int")).otherwise(hh)
    mm = F.when(length == 3, F.substring(t, 2, 2)).otherwise(F.substring(t, 3, 2)).try_cast("int")
    valid = t.rlike(HHMM_PATTERN) & (hh <= 23) & (mm <= 59)
    return F.when(valid, hh * 60 + mm)


def hhmm_hour(c) -> Column:
    """Hour of the day from ``HHmm`` or ``Hmm`` text; null when invalid."""
    return F.floor(hhmm_minutes(c) / 60).cast("int")


def doy_duration(cont_doy="cont_doy", discovery_doy="discovery_doy") -> Column:
    """Containment day of year minus discovery day of year plus one.

    This ignores the year, so fires contained after New Year get a negative
    value; it is kept because the size and cause models are defined on it.
    """
    wide = to_int(cont_doy).cast("long") - to_int(discovery_doy).cast("long") + F.lit(1)
    return wide.try_cast("int")


def date_duration(cont_date="cont_date", discovery_date="discovery_date") -> Column:
    """Calendar days from discovery to containment plus one, from Julian days."""
    return num(cont_date) - num(discovery_date) + F.lit(1.0)


def discovery_day(year="fire_year", doy="discovery_doy") -> Column:
    """Date of day ``doy`` in ``year`` (both text); null when the day is outside the year."""
    return day_of_year_date(to_int(year), to_int(doy))


def day_of_year_date(y: Column, d: Column) -> Column:
    """Date of day ``d`` in year ``y`` (both int); null when the day is outside the year.

    Pass column references rather than parsing expressions, so the parse runs once.
    """
    leap = ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))
    year_length = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    ok = y.between(1, 9998) & (d >= 1) & (d <= year_length)
    return F.when(ok, F.date_add(F.make_date(y, F.lit(1), F.lit(1)), d - 1))
