"""Typing of raw order values: day-first dates, profit text, load days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw dates are day-first text: one- or two-digit day and month, four-digit year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"
# Profit text: optional minus, digits, optionally a point and digits.
AMOUNT_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Rounding half away from zero to two places depends only on the first three
# decimals, so the value is cut there before the exact decimal cast.
AMOUNT_HEAD_PATTERN = r"^(-?[0-9]+(\.[0-9]{1,3})?)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MICROS_PER_DAY = 86_400_000_000


def parse_date(c: Column) -> Column:
    """Parse ``d/M/yyyy`` text into a DATE; anything else, or an impossible day, is NULL."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_FORMAT))


def parse_amount(c: Column) -> Column:
    """Parse profit text into DECIMAL(18,2), rounded half away from zero; bad text is NULL."""
    head = F.regexp_extract(c, AMOUNT_HEAD_PATTERN, 1).try_cast("decimal(38,3)")
    return F.when(c.rlike(AMOUNT_TEXT_PATTERN), round_amount(head).try_cast(AMOUNT_TYPE))


def bad_text(raw: Column, parsed: Column) -> Column:
    """True when the raw text is present but did not parse (empty text included)."""
    return raw.isNotNull() & parsed.isNull()


def round_amount(c: Column, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(c, scale)


def round_total(c: Column) -> Column:
    """Round a decimal sum to two places (half away from zero) as DECIMAL(28,2)."""
    return round_amount(c).cast(TOTAL_TYPE)


def order_year(c: Column) -> Column:
    """Calendar year of an order date."""
    return F.year(c)


def profit_total(c: Column | str = "profit") -> Column:
    """Rounded sum of line profit; NULLs skipped, an all-NULL group gives NULL."""
    return round_total(F.sum(c))


def load_day(ts: Column) -> Column:
    """UTC calendar day of a load timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
