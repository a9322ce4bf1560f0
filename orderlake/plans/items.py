"""Order lines: parse, default, de-duplicate, enrich, flag and price.

Prices arrive as text (``12.50``, ``12.5``, ``$12.50``); a price that is still not a
plain number once ``$`` is removed aborts the run, while a NULL price gives NULL
revenue. A missing discount is 0. Lines equal on cleaned business values are
duplicates and only the smallest ``order_item_id`` survives. Lines are looked up in
the catalogue after de-duplication, so a lookup can never hide or cause a fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import fill_default, net_revenue, parse_price
from orderlake.operators.relational import any_flag, dedupe_keep_first, flag_rows, gather_by_key, lookup_dimension

ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount"]
BUSINESS_KEY = ["order_id", "product_id", "quantity", "price", "discount"]
CLEAN_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
    "category", "is_active", "is_orphan_product", "has_zero_qty", "has_zero_price",
    "has_negative_price", "net_revenue",
]
PRICED_COLUMNS = [*CLEAN_COLUMNS[:6], "discount_was_null"]
UNCATEGORIZED = "Uncategorized"


def with_clean_values(items: DataFrame) -> DataFrame:
    """Add ``price`` (double, validated) and ``discount`` (double, NULL as 0)."""
    return items.withColumns({
        "price": parse_price("unit_price"),
        "discount": fill_default(F.col("discount_amount").cast("double"), 0.0),
    })


def deduplicated_lines(items: DataFrame, *, by_order: bool = True, tasks: int | None = None) -> DataFrame:
    """Raw lines plus clean values, one per business key, the smallest id kept.

    Lines are shuffled once, by order: duplicates share their order, and so do the joins
    with orders that follow. ``tasks`` sets to how many tasks; by default the lines are counted.
    Where no joins follow, ``by_order=False`` needs about half the memory, as no task then groups
    its lines twice.
    """
    rows = gather_by_key(items, "order_id", tasks) if by_order else items
    return dedupe_keep_first(with_clean_values(rows), BUSINESS_KEY, "order_item_id")


def deduplicated_order_items(items: DataFrame) -> DataFrame:
    """Raw lines with business-key duplicates removed, all six columns as delivered."""
    return deduplicated_lines(items).select(*ITEM_COLUMNS)


def priced_lines(items: DataFrame, *, by_order: bool = True, tasks: int | None = None) -> DataFrame:
    """What clean lines hold of the delivered ones; :func:`describe_lines` adds the rest.

    ``discount_was_null`` is true when the surviving line's raw discount was missing. The
    other parameters are those of :func:`deduplicated_lines`.
    """
    return deduplicated_lines(items, by_order=by_order, tasks=tasks).select(
        "order_item_id", "order_id", "product_id", "quantity",
        F.col("price").alias("unit_price"),
        F.col("discount").alias("discount_amount"),
        F.col("discount_amount").isNull().alias("discount_was_null"),
    )


def describe_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Look up the products of priced lines, flag the lines and add their net revenue."""
    catalogue = products.select("product_id", "category", "is_active", "product_name")
    looked_up = lookup_dimension(lines, catalogue, "product_id", found_col="_known")
    return flag_rows(looked_up, {
        "category": fill_default("category", UNCATEGORIZED),
        "is_orphan_product": ~F.col("_known"),
        "has_zero_qty": F.col("quantity") == 0,
        "has_zero_price": F.col("unit_price") == 0,
        "has_negative_price": F.col("unit_price") < 0,
        "net_revenue": net_revenue("quantity", "unit_price", "discount_amount"),
    })


def clean_order_items(items: DataFrame, products: DataFrame, *, with_discount_flag: bool = False,
                      by_order: bool = True) -> DataFrame:
    """Clean, priced and flagged order lines; only duplicates are dropped.

    With ``with_discount_flag`` the result also carries ``discount_was_null`` and
    ``product_name`` (NULL when the product is unknown), which the gold fact needs; one lookup
    serves both. ``by_order``: as for :func:`deduplicated_lines`.
    """
    extra = ["discount_was_null", "product_name"] if with_discount_flag else []
    return describe_lines(priced_lines(items, by_order=by_order), products).select(*CLEAN_COLUMNS, *extra)


QUALITY_FLAGS = ["has_zero_qty", "has_zero_price", "has_negative_price", "is_orphan_product"]


def flagged_items(clean: DataFrame) -> DataFrame:
    """Clean lines carrying any quality flag; inactive products alone do not qualify."""
    return clean.where(any_flag(QUALITY_FLAGS))


def item_flag_counts(clean: DataFrame) -> DataFrame:
    """One row: how many clean lines carry each quality flag."""
    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("has_zero_qty")).alias("zero_qty"),
        F.count_if(F.col("has_zero_price")).alias("zero_price"),
        F.count_if(F.col("has_negative_price")).alias("negative_price"),
        F.count_if(F.col("is_orphan_product")).alias("orphan"),
        F.count_if(~F.col("is_active")).alias("inactive"),
        F.count_if(any_flag(QUALITY_FLAGS)).alias("any_flag"),
    )


# DuckDB statements for the test suite, over views named after the feeds.
_CLEAN_VALUES_SQL = """
SELECT *, CAST(replace(unit_price, '$', '') AS DOUBLE) AS price,
       coalesce(CAST(discount_amount AS DOUBLE), 0) AS discount
FROM order_items
"""

DEDUPLICATED_ORDER_ITEMS_SQL = f"""
WITH v AS ({_CLEAN_VALUES_SQL}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id, quantity, price, discount ORDER BY order_item_id) AS rn
      FROM v)
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount FROM r WHERE rn = 1
"""

CLEAN_ORDER_ITEMS_SQL = f"""
WITH v AS ({_CLEAN_VALUES_SQL}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id, quantity, price, discount ORDER BY order_item_id) AS rn
      FROM v)
SELECT r.order_item_id, r.order_id, r.product_id, r.quantity, r.price AS unit_price,
       r.discount AS discount_amount, coalesce(p.category, 'Uncategorized') AS category,
       p.is_active, p.product_id IS NULL AS is_orphan_product,
       r.quantity = 0 AS has_zero_qty, r.price = 0 AS has_zero_price, r.price < 0 AS has_negative_price,
       r.quantity * r.price - r.discount AS net_revenue
FROM r LEFT JOIN products p ON p.product_id = r.product_id
WHERE r.rn = 1
"""

FLAGGED_ITEMS_SQL = f"""
SELECT * FROM ({CLEAN_ORDER_ITEMS_SQL})
WHERE coalesce(has_zero_qty, false) OR coalesce(has_zero_price, false)
   OR coalesce(has_negative_price, false) OR is_orphan_product
"""
