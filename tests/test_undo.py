"""Withdrawn load days, erased customers and traced files; all people, orders and files here are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from ordergrain.plans import  silver
from ordergrain.sources.tables import TableStore
ORDER_TYPES = ("row_id long, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
               "product_id string, quantity long, price double, discount double, profit string, _processing_date timestamp")


def order(row_id, customer, product, profit, when) -> tuple:
    return row_id, "O-1", "5/1/2016", "6/1/2016", "Std", customer, product, 1, 2.0, 0.0, profit, when


def person(number, name, email, country, when) -> tuple:
    return number, name, email, None, None, None, country, None, None, None, None, when


def test_folders_of_earlier_runs_are_named_and_stay(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    first.replace("silver.names", spark.range(3))
    later = TableStore(spark, str(tmp_path))
    for n in (4, 5):
        later.replace("silver.names", spark.range(n))
    assert [os.path.basename(p) for p in later.discard_older("silver.names")] == ["v000001"]
    assert [n for n, _, _ in later.versions("silver.names")] == [1, 3] and later.count("silver.names") == 5
