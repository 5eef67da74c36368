from pyspark.sql import functions as F

from shopledger.functions import cleansing as c
from shopledger.functions.money import r2_div, r2_pct


def test_customer_type_and_gender(spark):
    df = spark.createDataFrame([(" reg ",), ("p",), ("vip",), (None,), ("PREMIUM",), ("r",)], "v string")
    got = [r[0] for r in df.select(c.normalize_customer_type(F.col("v"))).collect()]
    assert got == ["Regular", "Premium", "Unknown", "Unknown", "Premium", "Regular"]
    df = spark.createDataFrame([("m",), (" Female",), ("x",), (None,), ("MALE",)], "v string")
    got = [r[0] for r in df.select(c.normalize_gender(F.col("v"))).collect()]
    assert got == ["Male", "Female", "Other", "Other", "Male"]


def test_ranges_and_floors(spark):
    df = spark.createDataFrame([(18,), (120,), (17,), (121,), (None,)], "v bigint")
    assert [r[0] for r in df.select(c.valid_age(F.col("v"))).collect()] == [18, 120, None, None, None]
    df = spark.createDataFrame([(-1,), (None,), (7,)], "v bigint")
    assert [r[0] for r in df.select(c.floor_total_purchases(F.col("v"))).collect()] == [0, 0, 7]
    assert [r[0] for r in df.select(c.floor_stock(F.col("v"))).collect()] == [0, 0, 7]
    df = spark.createDataFrame([(-0.01,), (None,), (3.5,)], "v double")
    assert [r[0] for r in df.select(c.floor_price(F.col("v"))).collect()] == [0.0, None, 3.5]
    df = spark.createDataFrame([(0.0,), (5.0,), (-1.0,), (5.1,), (None,)], "v double")
    assert [r[0] for r in df.select(c.valid_rating(F.col("v"))).collect()] == [0.0, 5.0, 0.0, 0.0, 0.0]


def test_exact_rounding(spark):
    df = spark.createDataFrame([("10.05", 2), ("-10.05", 2), ("1.00", 3), ("2.00", 3), ("0.01", 2), ("5.00", 0)],
                               "n string, d bigint").select(F.col("n").cast("decimal(18,2)").alias("n"), "d")
    got = [r[0] for r in df.select(r2_div(F.col("n"), F.col("d"))).collect()]
    # Halves round away from zero; a zero divisor gives null.
    assert got == [5.03, -5.03, 0.33, 0.67, 0.01, None]
    exact = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "a bigint, b bigint")
    assert [r[0] for r in exact.select(r2_pct(F.col("a"), F.col("b"))).collect()] == [33.33, 66.67, 12.5]
    halves = spark.createDataFrame([(1005, 1000), (-1005, 1000)], "a bigint, b bigint")
    assert [r[0] for r in halves.select(r2_div(F.col("a"), F.col("b"))).collect()] == [1.01, -1.01]
