"""A hand-written retail data set for the rules the delivered data leaves untested.

Report month 2021-03. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas

MONTH = dt.date(2021, 3, 1)
LOAD = dt.datetime(2021, 4, 2, 0, 0, tzinfo=dt.timezone.utc)

STORES = [("A", "North", "WA", "X"), ("B", "South", "OR", "Y"), ("C", "Idle", "OR", "Y")]
PRODUCTS = [
    ("K1", "Green tea", "Tea", Decimal("10.00"), True),
    ("K2", "Dark roast", "Coffee", Decimal("20.00"), True),
    ("K3", "Old mug", "Gear", Decimal("5.00"), False),
]
EVENTS = [
    ("E1", "A", "U1", 1, "2021-03-02 09:00:00", "c", "pending"),
    ("E1", "A", "U1", 2, "2021-03-02 12:00:00", "u", "  COMPLETED"),
    ("E2", "A", None, 1, "03/31/2021 23:30", "c", "pending"),
    ("E2", "A", None, 2, "2021-04-01 08:00:00", "u", "Completed"),
    ("E3", "A", "U2", 1, "2021-02-28 20:00:00", "c", "pending"),
    ("E3", "A", "U2", 2, "2021-03-01 08:00:00", "u", "completed"),
    ("E4", "B", "U3", 1, "2021-03-05 10:00:00", "c", "pending"),
    ("E4", "B", "U3", 3, "2021-03-05 09:00:00", "u", "refunded"),
    ("E4", "B", "U3", 2, "2021-03-05 11:00:00", "u", "completed"),
    ("E5", "B", "U4", 1, "2021-03-06 10:00:00", "c", "pending"),
    ("E5", "B", "U4", 2, "2021-03-06 11:00:00", "u", "completed"),
    ("E5", "B", "U4", 3, "2021-03-07 10:00:00", "d", "completed"),
    ("E6", "A", "U5", 1, "2021-03-08 10:00:00", "c", "pending"),
    ("E6", "A", "U5", 2, "2021-03-08 11:00:00", "d", "pending"),
    ("E6", "B", "U5", 3, "2021-03-09 10:00:00", "u", "completed"),
    ("E7", "B", "U6", 2, "2021-03-10 10:00:00", "u", "completed"),
    ("E8", "B", "U7", 1, "not a date", "c", "pending"),
    ("E8", "B", "U7", 2, "2021-03-11 10:00:00", "u", "completed"),
]
ITEMS = [
    ("L01", "E1", "K1", 2, "$10.00", None),
    ("L02", "E1", "K1", 2, "10.0", Decimal("0")),
    ("L03", "E1", "K1", 2, "10.00", Decimal("1.50")),
    ("L04", "E1", "K9", 1, "7.00", None),
    ("L05", "E2", "K2", 2, "20.00", Decimal("1.50")),
    ("L06", "E2", "K3", 1, "5.00", None),
    ("L07", "E3", "K2", 1, "20.00", None),
    ("L08", "E4", "K2", 1, "20.00", None),
    ("L09", "E5", "K1", 9, "10.00", None),
    ("L10", "E6", "K2", 3, "20.00", None),
    ("L11", "E6", "K1", 0, "10.00", Decimal("2.00")),
    ("L12", "E6", "K3", 1, "0", None),
    ("L13", "E6", "K3", 2, "-4.00", None),
    ("L14", "E7", "K1", 1, "10.00", None),
    ("L15", "E8", "K1", 1, "10.00", None),
    ("L16", "E9", "K1", 1, "10.00", None),
]


def events(spark: SparkSession, rows=None) -> DataFrame:
    rows = EVENTS if rows is None else rows
    return spark.createDataFrame([(*r, LOAD) if len(r) == 7 else r for r in rows], schemas.ORDER_EVENTS)


def items(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(ITEMS if rows is None else rows, schemas.ORDER_ITEMS)


def products(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(PRODUCTS if rows is None else rows, schemas.PRODUCTS)


def stores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STORES, schemas.STORES)
