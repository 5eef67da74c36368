import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators.ranking import ntile, rank_desc, running_total_desc
from shopledger.plans import audit, sales

from conftest import rows

FACT = ("transaction_id string, customer_id bigint, product_id bigint, quantity bigint, store_type string, "
        "total_amount double, transaction_date date, payment_method string")
A = dt.date(2023, 12, 31)


def facts(spark, data):
    """data: (txn, customer, product, amount, date)."""
    return spark.createDataFrame(
        [(t, c, p, 1, "Online", amt, d, "Cash") for t, c, p, amt, d in data], FACT)


def dims(spark, ids, category="C"):
    return spark.createDataFrame([(i, f"n{i}", category) for i in ids], "product_id bigint, name string, category string")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_distributed_ntile_equals_window(spark, parts):
    df = spark.range(0, 103).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = ntile(df, order, 5, "t").select("k", "t")
    want = df.select("k", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        assert rows(ours, "k", "t") == rows(want, "k", "t")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rank_and_running_total_with_ties(spark):
    df = spark.createDataFrame([(1, 40), (2, 40), (3, 20), (4, 10)], "k bigint, v bigint")
    assert rows(rank_desc(df, "v", "r"), "k", "r") == [(1, 1), (2, 1), (3, 3), (4, 4)]
    got = running_total_desc(df, "v", "c", "t")
    assert rows(got, "k", "c", "t") == [(1, 80, 110), (2, 80, 110), (3, 100, 110), (4, 110, 110)]


def test_overview_null_day_and_calendar(spark):
    f = facts(spark, [("T1", 1, 1, 1.0, None), ("T2", 1, 1, 2.0, dt.date(2019, 12, 31)),
                      ("T3", None, 1, 3.0, dt.date(2020, 1, 1))])
    assert sales.sales_overview_by_day(f).count() == 3
    cal = sales.sales_overview_in_calendar(f, "2020-01-01", 1461).collect()
    assert len(cal) == 1 and cal[0]["total_customers"] == 0
    assert sales.sales_overview_joined_calendar(spark, f).count() == 1


def test_seasonality_averages_over_years_with_sales(spark):
    data = [("a", 1, 1, 30.0, dt.date(2022, 1, 5)), ("b", 1, 1, 50.0, dt.date(2023, 1, 9)),
            ("c", 1, 1, 40.0, dt.date(2022, 3, 5)), ("d", 1, 1, 20.0, dt.date(2023, 7, 5)), ("e", 1, 1, 9.0, None)]
    found = sales.sales_monthly_seasonality(facts(spark, data))
    assert rows(found, *found.columns) == [("Jan", 40.0, 40.0, 1), ("Jul", 20.0, 20.0, 3), ("Mar", 40.0, 40.0, 1)]


def test_orphan_orders_name_the_missing_side(spark):
    orders = facts(spark, [("known", 1, 1, 5.0, A), ("no customer", 9, 1, 5.0, A), ("no product", 1, 9, 5.0, A),
                           ("null ids", None, None, 5.0, A), ("both", 9, 9, 5.0, A)])
    people = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    found = audit.orphan_orders_report(orders, people, dims(spark, [1, None]))
    assert rows(found, "transaction_id", "missing_customer", "missing_product") == [
        ("both", True, True), ("no customer", True, False), ("no product", False, True), ("null ids", True, True)]
