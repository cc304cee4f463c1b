"""Cleaner and parser vectors: the known examples and edge cases, row by row.

All names and phone numbers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordergrain.functions.text import (
    clean_person_name,
    format_phone,
    normalize_name,
    unquote_if_wrapped,
    unquote_text,
)
from ordergrain.functions.values import parse_amount, parse_date

NAMES = [
    ("Ad.  ..am Hart", "Adam Hart"),
    ("Tam&^*ara Willing___)ham", "Tamara Willingham"),
    ("Russell D'Ascenzo", "Russell D'Ascenzo"),
    ("B         ecky Martin", "Becky Martin"),
    ("Shirl)(*&ey Schmidt", "Shirley Schmidt"),
    (None, "NA"),
    ("John  Smith", "JohnSmith"),
    ("mary ann", "maryann"),
    ("a b c", "ab c"),
    ("Anne-Marie Lee", "AnneMarie Lee"),
    ("José García", "Jos Garca"),
    ("1 Ann", " Ann"),
    ("123", ""),
    ("\tAnn Lee ", "\tAnn Lee"),
]

PHONES = [
    ("421.580.0902", "421-580-0902"),
    ("542-415-0246", "542-415-0246"),
    ("7185624866", "718-562-4866"),
    ("(563)647-4830", "563-647-4830"),
    ("775-548-2891x2689", "775-548-2891"),
    (None, None),
    ("#ERROR!", None),
    ("555-1234", None),
    ("001-542-415-0246x314", "542-415-0246"),
    ("+1-542-415-0246", "154-241-0246"),
    ("555-001-2345", "555-234-2345"),
    ("not a number", "--"),
]

PRODUCT_NAMES = [
    ("Test Product", "Test Product", "Test Product"),
    ('"Test Product 2"" x 2"""', 'Test Product 2" x 2"', 'Test Product 2" x 2"'),
    ('Ruler 12"', "Ruler 12", 'Ruler 12"'),
    (None, None, None),
    ('"', "", '"'),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_person_name(spark):
    assert _apply(spark, [n for n, _ in NAMES], clean_person_name) == [e for _, e in NAMES]


def test_format_phone(spark):
    assert _apply(spark, [p for p, _ in PHONES], format_phone) == [e for _, e in PHONES]


def test_unquote(spark):
    raw = [r for r, _, _ in PRODUCT_NAMES]
    assert _apply(spark, raw, unquote_text) == [u for _, u, _ in PRODUCT_NAMES]
    assert _apply(spark, raw, unquote_if_wrapped) == [m for _, _, m in PRODUCT_NAMES]


def test_parse_date(spark):
    got = _apply(spark, ["5/3/2016", "05/03/2016", "31/2/2016", "", "5/3/16", "2016-03-05",
                         "13/13/2015", None], parse_date)
    d = dt.date(2016, 3, 5)
    assert got == [d, d, None, None, None, None, None, None]


def test_parse_amount_rounds_half_away_from_zero(spark):
    got = _apply(spark, ["-42.593", "1,024.50", "0.125", "-0.125", "0.1249", "12", "1.", "-.5",
                         "#VALUE!", "", None, "2.675"], parse_amount)
    assert got == [Decimal("-42.59"), None, Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"),
                   Decimal("12.00"), None, None, None, None, None, Decimal("2.68")]


@pytest.mark.parametrize("raw, want", [("Sub-Category", "sub_category"), ("Row ID", "row_id"),
                                       ("Address 1", "address_1"), ("Price per product",
                                                                    "price_per_product")])
def test_normalize_name(raw, want):
    assert normalize_name(raw) == want
