"""Very long and awkward values in landing files and text columns."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ordergrain.functions.text import format_phone, unquote_text
from ordergrain.functions.values import parse_amount


def test_line_breaks_at_the_end_of_values(spark):
    row = spark.range(1).select(
        parse_amount(F.lit("12.50\n")).alias("amount"), unquote_text(F.lit('"a"\n')).alias("name"),
        unquote_text(F.lit('"')).alias("lone"), unquote_text(F.lit('"Board 12"" x 18"""')).alias("inches"),
        format_phone(F.lit("421.580.0902")).alias("phone"), format_phone(F.lit("not available")).alias("none")).first()
    assert row.amount is None and row.name == 'a"\n' and row.lone == "" and row.inches == 'Board 12" x 18"'
    assert row.phone == "421-580-0902" and row.none == "--"
