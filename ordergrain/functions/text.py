"""Text cleaners for customer names, phone numbers, product names and headers.

All are Column -> Column compositions of built-in expressions, so they run
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name cleaning patterns: characters kept (ASCII letters, whitespace,
# apostrophe), then separators to delete (a run of two or more, or one between
# two lower-case letters, which are kept through the groups).
NAME_JUNK_PATTERN = r"[^a-zA-Z\s']"
NAME_SEPARATOR_PATTERN = r"[\s']{2,}|([a-z])[\s']([a-z])"
NAME_SEPARATOR_REPLACEMENT = "$1$2"
MISSING_LABEL = "NA"

# Phone rules: unusable markers, extension, international prefix, non-digits,
# and the three groups joined as NNN-NNN-NNNN.
PHONE_ERROR_TEXT = "#ERROR!"
PHONE_MIN_LENGTH = 10
PHONE_EXTENSION_PATTERN = r"x\d+"
PHONE_PREFIX_PATTERN = r"001[-.]"
PHONE_FULL_PATTERN = r"\A[0-9]{3}-[0-9]{3}-[0-9]{4}\z"

# Column-name normalisation: lower-case, then each of these characters becomes
# one underscore (space, tab, newline and , - . / : ; { } ( ) = ").
HEADER_SEPARATORS = " \t\n,-./:;{}()=\""
HEADER_SEPARATOR_CLASS = "[ \\t\\n,\\-./:;{}()=\"]"


def clean_person_name(c: Column) -> Column:
    """Strip junk characters from a person name and rejoin split words.

    Trims spaces, deletes everything but ASCII letters, whitespace and
    apostrophes, then deletes separator runs and single separators inside a
    lower-case word; NULL becomes ``NA``.  The result is not re-trimmed.
    """
    kept = F.regexp_replace(F.trim(c), NAME_JUNK_PATTERN, "")
    joined = F.regexp_replace(kept, NAME_SEPARATOR_PATTERN, NAME_SEPARATOR_REPLACEMENT)
    return F.coalesce(joined, F.lit(MISSING_LABEL))


def format_phone(c: Column) -> Column:
    """Rewrite a phone number as ``NNN-NNN-NNNN``; unusable input gives NULL.

    NULL, ``#ERROR!`` and text under ten characters are unusable.  Otherwise an
    extension and ``001-``/``001.`` prefixes are dropped, non-digits removed and
    the first three, next three and last four digits joined.  A group with too
    few digits is empty; the digit count is not otherwise checked.
    """
    digits = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(c, PHONE_EXTENSION_PATTERN, ""), PHONE_PREFIX_PATTERN, ""),
        r"\D", "")
    count = F.length(digits)
    area = F.when(count >= 3, F.left(digits, F.lit(3))).otherwise("")
    exchange = F.when(count >= 6, F.substring(digits, 4, 3)).otherwise("")
    line = F.when(count >= 4, F.right(digits, F.lit(4))).otherwise("")
    joined = F.concat(area, F.lit("-"), exchange, F.lit("-"), line)
    unusable = c.isNull() | (c == F.lit(PHONE_ERROR_TEXT)) | (F.length(c) < PHONE_MIN_LENGTH)
    return F.when(unusable, F.lit(None).cast("string")).otherwise(joined)


def is_full_phone(c: Column) -> Column:
    """True when the value is exactly three digits, three digits, four digits."""
    return F.coalesce(c.rlike(PHONE_FULL_PATTERN), F.lit(False))


def unquote_text(c: Column) -> Column:
    """Remove one leading and one trailing quote, then un-double inner quotes."""
    quote = F.lit('"')
    opened = F.when(F.startswith(c, quote), F.right(c, F.length(c) - 1)).otherwise(c)
    closed = F.when(F.endswith(opened, quote), F.left(opened, F.length(opened) - 1)).otherwise(opened)
    return F.replace(closed, F.lit('""'), quote)


def unquote_if_wrapped(c: Column) -> Column:
    """Apply :func:`unquote_text` only to values wrapped in quotes at both ends.

    A real trailing inch mark (``Ruler 12"``) is left alone.
    """
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(wrapped, unquote_text(c)).otherwise(c)


def fill_missing(c: Column, value: str = MISSING_LABEL) -> Column:
    """Replace NULL with a label (``NA`` by default)."""
    return F.coalesce(c, F.lit(value))


def normalize_header(c: Column) -> Column:
    """Column form of :func:`normalize_name`, for headers held as data."""
    return F.regexp_replace(F.lower(c), HEADER_SEPARATOR_CLASS, "_")


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn each separator character into ``_``.

    Digits and other characters are kept, so ``Address 1`` becomes ``address_1``.
    """
    return re.sub("[" + re.escape(HEADER_SEPARATORS) + "]", "_", name.lower())


def normalize_column_names(df):
    """Rename every column with :func:`normalize_name`; fail on a collision."""
    names = [normalize_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)
