"""Products that are bought in the same order.

A basket's products are compared with each other, which for a basket of thousands means
millions of pairs. Products of a basket are therefore dealt into tiles of bounded size, and
pairs are formed tile against tile, each in a group of its own: a large basket spreads over
many tasks, and a usual one is a single tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.orders import CURRENT_ORDERS_SQL

#: Products of a tile, on average.
TILE = 200


def baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, product_id), once each, of completed orders."""
    completed = orders.where("current_status = 'completed'").select("order_id")
    return items.select("order_id", "product_id").distinct().join(completed, "order_id", "left_semi")


def tiled(products: DataFrame, tile: int = TILE) -> DataFrame:
    """Add to each basket row ``tile``, its own, and ``tiles``, how many its basket has."""
    tiles = products.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    return products.join(tiles, "order_id").withColumn("tile", F.pmod(F.xxhash64("product_id"), "tiles"))


def pairs(products: DataFrame, tile: int = TILE) -> DataFrame:
    """(product_a, product_b) for every two products of a basket, the smaller id first."""
    placed = tiled(products, tile)
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    first = placed.select("order_id", F.col("tile").alias("a"), each.alias("b"), F.col("product_id").alias("product_a"))
    second = placed.select("order_id", each.alias("a"), F.col("tile").alias("b"), F.col("product_id").alias("product_b"))
    return first.join(second, ["order_id", "a", "b"]).where("product_a < product_b").select("product_a", "product_b")


def products_bought_together(products: DataFrame) -> DataFrame:
    """Pairs of products with the baskets that hold both, and the lift over chance.

    ``products`` is a stored result of :func:`baskets`, as it is read several times. ``lift`` is
    the number of shared baskets over the number to be expected if products were bought
    independently of each other.
    """
    held = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = float(products.select("order_id").distinct().count())
    together = pairs(products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: held.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    counted = together.join(of("a"), "product_a").join(of("b"), "product_b")
    lift = F.col("orders") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


# DuckDB statement for the test suite, over views named after the feeds.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT order_id FROM ({CURRENT_ORDERS_SQL}) WHERE current_status = 'completed')),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, a.n AS orders_a, b2.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.n * b2.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b2 ON b2.product_id = product_b
"""
