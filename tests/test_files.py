"""Path readers round-tripping files written to a fresh folder (contents made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile

from ordergrain.operators.enrich import enrich_with_products
from ordergrain.sources import files


def _folder():
    return tempfile.mkdtemp(prefix="files-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_read_csv_keeps_doubled_quotes_and_commas(spark):
    d = _folder()
    with open(os.path.join(d, "p.csv"), "w", newline="") as fh:
        fh.write('Product ID,Sub-Category,Product Name\r\n'
                 'P-1,Paper,"Board 12"", x 18"""\r\n'
                 'P-2,Binders,Plain\r\n')
    rows = files.read_csv(spark, d).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [("P-1", "Paper", 'Board 12", x 18"'),
                                        ("P-2", "Binders", "Plain")]


def test_read_json_multiline_array(spark):
    d = _folder()
    objs = [{"Row ID": 1, "Order ID": "O-1", "Profit": "n/a"},
            {"Row ID": 2, "Order ID": "O-2", "Profit": 3.5}]
    with open(os.path.join(d, "o.json"), "w") as fh:
        json.dump(objs, fh, indent=2)
    df = files.read_json(spark, d)
    assert df.columns == ["order_id", "profit", "row_id"]
    assert sorted((r.row_id, r.order_id, r.profit) for r in df.collect()) == [
        (1, "O-1", "n/a"), (2, "O-2", "3.5")]


def test_enrich_with_products_does_not_repeat_lines(spark):
    lines = spark.createDataFrame([(1, "P-1"), (2, "P-9"), (3, None)], "row_id int, product_id string")
    master = spark.createDataFrame(
        [("P-1", "S2", "Furniture", "Chairs", 5), ("P-1", "S1", "Technology", "Phones", 5),
         ("P-1", None, "NA", "NA", 4)],
        "product_id string, state string, category string, sub_category string, _loaded_at int")
    got = sorted((r.row_id, r.product_id, r.category, r.sub_category)
                 for r in enrich_with_products(lines, master).collect())
    assert got == [(1, "P-1", "Technology", "Phones"), (2, "P-9", None, None), (3, None, None, None)]
