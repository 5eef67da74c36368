"""Customer versions, the order change feed and lapsed customers: small cases and their laws on odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopledger import run
from shopledger.streaming.orders import lapsed_customer_alerts

from conftest import rows, sf

T = [dt.datetime(2022, 1, d) for d in range(1, 10)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_last_versions_are_the_current_customers(spark, folder):
    found = run.customer_history(spark, sf(folder)).cache()
    current = run.merge_customers(spark, sf(folder)).drop("last_updated_timestamp")
    last = found.where("valid_to is null").select(*current.columns)
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()
    assert found.where("valid_from >= valid_to").isEmpty()


def test_alerts_without_return_are_the_inactive_buyers(spark):
    alerts = lapsed_customer_alerts(spark, sf("sf0.001"))
    facts = run.merge_orders(spark, sf("sf0.001")).where("transaction_date is not null").cache()
    bound = F.date_sub(F.lit(facts.agg(F.max("transaction_date")).first()[0]), 90)
    inactive = facts.where("customer_id is not null").groupBy("customer_id").agg(F.max("transaction_date").alias("d")).where(F.col("d") < bound)
    assert rows(alerts.where("returned_on is null"), "customer_id", "last_purchase") == rows(inactive, "customer_id", "d")


def test_change_feed_shuffles_orders_once(spark):
    plan = run.order_change_feed(spark, sf("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
