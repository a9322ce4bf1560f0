"""Products bought together against a plain count; the baskets written out here are made up."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import baskets
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_query_matches_statement(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.products_bought_together(spark, sf_dir), sf_dir, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_tiles_make_every_pair_once(spark):
    some = {f"O{k}": [f"P{p:02d}" for p in range(k, k * 3)] for k in range(1, 13)}
    products = spark.createDataFrame([(o, p) for o, own in some.items() for p in own], "order_id string, product_id string")
    expected = Counter(pair for own in some.values() for pair in combinations(own, 2))
    for tile in (1, 4, 200):
        assert Counter(map(tuple, baskets.pairs(products, tile).collect())) == expected


def test_a_very_large_basket_is_dealt_out(spark):
    products = spark.range(5000).select(F.lit("O1").alias("order_id"), F.format_string("P%05d", "id").alias("product_id"))
    tiles = baskets.tiled(products).groupBy("order_id", "tile").count()
    assert tiles.agg(F.max("count")).first()[0] < 1.5 * baskets.TILE
    assert baskets.pairs(products).count() == 5000 * 4999 // 2
