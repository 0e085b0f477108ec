"""Values at the edge: tiny stores, huge amounts, odd quotes and line breaks."""

import csv

import pytest

from pyspark.sql import functions as F

from storelytics.functions.addresses import canonical_address, is_address
from storelytics.functions.graph import connected_components
from storelytics.functions.money import payout_columns, truncate_to_units
from storelytics.operators.approximate import distinct_estimate
from storelytics.operators.baskets import basket_pairs
from storelytics.operators.catalog_upload import parse_catalog_lines, price_of


def test_pairs_of_a_store_with_two_products(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, 10), (3, 20)], "order_id long, product_id long")
    assert [tuple(r) for r in basket_pairs(lines).collect()] == [(1, 10, 20, 1)]


def test_shares_are_exact_up_to_the_largest_amount(spark):
    held = [0, 1, 99, 1125899906842603, 2**63 - 1]
    df = spark.createDataFrame([(h,) for h in held], "held long")
    for row in df.select("held", *[c.alias(n) for n, c in payout_columns(F.col("held")).items()]).collect():
        owner, courier = row.held * 80 // 100, row.held * 20 // 100
        assert (row.owner_amount, row.courier_amount, row.remainder) == (owner, courier, row.held - owner - courier)


def test_a_total_beyond_64_bits_stops_nothing(spark):
    df = spark.createDataFrame([(9e30,), (12.9,), (-3.7,)], "total double")
    assert [r[0] for r in df.select(truncate_to_units(F.col("total"))).collect()] == [2**63 - 1, 12, -3]


def test_an_address_ends_with_its_last_digit(spark):
    df = spark.createDataFrame([("0x" + "a" * 40 + "\n",), ("0X" + "A" * 40,)], "a string")
    got = df.select(is_address(F.col("a")), canonical_address(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, "0x" + "a" * 40)]


LINES = [
    'Tools|Pipe 6",Bolt 4",3.5',
    '"open,Bolt,3.5',
    '"a ""b"" , c",d,1',
    'a,"b,c",1,"x"',
    '"a"b"c,d",2',
    ",,",
    "a",
]


def test_fields_are_counted_as_csv_readers_do(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i int, line string")
    got = [r.n_fields for r in parse_catalog_lines(df).orderBy("i").collect()]
    assert got == [len(next(csv.reader([line]))) for line in LINES]


def test_an_infinite_price_is_no_price(spark):
    df = spark.createDataFrame([("1e999",), ("1e2",)], "p string")
    assert [r[0] for r in df.select(price_of(F.col("p"))).collect()] == [None, 100.0]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(5, i) for i in range(1000, 1200)]
    got = dict(connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 401)} | {i: 5 for i in [5, *range(1000, 1200)]}


@pytest.mark.parametrize("size", [1, 40, 999, 1_001, 20_000])
def test_distinct_estimates_stay_close_at_every_size(spark, size):
    df = spark.range(size * 3).select(F.lit(1).alias("k"), (F.col("id") % size).cast("string").alias("v"))
    assert distinct_estimate(df, ["k"], "v", "n").first().n == pytest.approx(size, rel=0.03)
