"""Column expressions shared by the star builders, reports and checks.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z: Java's $ would also match before a trailing line break.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(c: str | Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    c = _col(c)
    return c.rlike(_ISO_DATE) & c.try_cast("date").isNotNull()


def parse_date_lenient(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (``unknown``, ``2021-02-30``) gives NULL."""
    c = _col(c)
    # Once the layout is known, a cast gives the same date as a pattern in a fraction of the time.
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def parse_date_strict(c: str | Column, what: str = "date") -> Column:
    """``yyyy-MM-dd`` text to a date; NULL stays NULL, other text fails the job."""
    c = _col(c)
    parsed = parse_date_lenient(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a yyyy-MM-dd {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def date_key(d: str | Column) -> Column:
    """Eight-digit ``yyyyMMdd`` integer key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: str | Column) -> Column:
    """The date of a :func:`date_key`, also before the year 1000, whose keys have fewer digits."""
    key = _col(key)
    return F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)


def weekday_name(d: str | Column) -> Column:
    """English day name with a capital initial, ``Monday`` to ``Sunday``."""
    return F.date_format(_col(d), "EEEE")


def is_integer_text(c: str | Column) -> Column:
    """Digits with an optional leading minus and nothing else."""
    return _col(c).rlike(_INTEGER_TEXT)


def is_decimal_text(c: str | Column) -> Column:
    """A plain or scientific decimal number."""
    return _col(c).rlike(_DECIMAL_TEXT)


def parse_int_strict(c: str | Column, what: str = "integer") -> Column:
    """Integer text to int; NULL stays NULL, other text (or overflow) fails the job.

    Spark's own cast trims spaces, so the text is checked first.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        ~is_integer_text(c),
        F.raise_error(F.concat(F.lit(f"not integer text in {what}: "), c)).cast("int"),
    ).otherwise(c.cast("int"))


def parse_int_lenient(c: str | Column) -> Column:
    """Integer text to int; anything else gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def has_space(c: str | Column) -> Column:
    """True when the text contains a space; NULL text is false."""
    return F.coalesce(F.instr(_col(c), " ") > 0, F.lit(False))


def street_number(addr: str | Column) -> Column:
    """Text before the first space, untrimmed (``' Oak'`` gives ``''``)."""
    addr = _col(addr)
    return F.substring_index(addr, " ", 1)


def street_name(addr: str | Column) -> Column:
    """Text after the first space, untrimmed (``'PO BOX 7'`` gives ``'BOX 7'``)."""
    addr = _col(addr)
    return F.substr(addr, F.instr(addr, " ") + F.lit(1))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to two places, from the exact quotient.

    Integer arithmetic keeps it exact: 23 of 160 gives 14.38.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    num = part * 20000 + whole
    den = whole * 2
    hundredths = (num - F.pmod(num, den)) / den  # exact: num - pmod is a multiple of den
    return F.when(whole > 0, hundredths / F.lit(100.0))
