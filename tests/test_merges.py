import datetime as dt
import os

from pyspark.sql import functions as F

from shopledger import run, schemas
from shopledger.operators.latest import merge_counts, upsert
from shopledger.plans import audit
from shopledger.plans.warehouse import Warehouse, clean_orders, current_orders, current_products

from conftest import rows, sf

T0 = dt.datetime(2021, 1, 1)
TARGET = "k bigint, v string, landed_at timestamp_ntz, source_file_name string, " \
         "source_file_row_number bigint, last_updated_timestamp timestamp_ntz"
ORDER = schemas.LANDING_ORDER


def _changes(spark, data):
    return spark.createDataFrame(data, "k bigint, v string, landed_at timestamp_ntz, "
                                       "source_file_name string, source_file_row_number bigint")


def test_upsert_overwrites_with_nulls_and_counts(spark):
    target = spark.createDataFrame([(1, "a", T0, "f", 1, T0), (2, "b", T0, "f", 2, T0)], TARGET)
    later = T0 + dt.timedelta(days=1)
    changes = _changes(spark, [(2, None, later, "g", 1), (3, "c", later, "g", 2)])
    merged = upsert(target, changes, "k", ORDER, F.lit(later))
    counts = merged.agg(*merge_counts(merged)).first()
    assert (counts["inserted"], counts["updated"]) == (1, 1)
    assert rows(merged, "k", "v") == [(1, "a"), (2, None), (3, "c")]


def test_upsert_unchanged_row_counts_as_update_and_replay_is_stable(spark):
    target = spark.createDataFrame([(1, "a", T0, "f", 1, T0)], TARGET)
    same = _changes(spark, [(1, "a", T0, "f", 1)])
    merged = upsert(target, same, "k", ORDER, F.lit(T0 + dt.timedelta(hours=1)))
    assert merged.agg(*merge_counts(merged)).first()["updated"] == 1
    older = _changes(spark, [(1, "old", T0 - dt.timedelta(days=1), "e", 1)])
    replayed = upsert(target, older, "k", ORDER, F.lit(T0))
    assert rows(replayed, "k", "v") == [(1, "a")]


def test_duplicate_key_in_batch_takes_latest_and_null_product_keys_stay(spark):
    raw = spark.createDataFrame(
        [(1, "a", None, None, 1.0, 1, 1.0, True, "f", 1, T0, T0),
         (1, "b", None, None, 2.0, 1, 1.0, True, "f", 2, T0, T0),
         (None, "n", None, None, 2.0, 1, 1.0, True, "f", 3, T0, T0),
         (None, "n", None, None, 2.0, 1, 1.0, True, "g", 3, T0, T0)],
        "product_id bigint, name string, category string, brand string, price double, stock_quantity bigint, "
        "rating double, is_active boolean, source_file_name string, source_file_row_number bigint, "
        "ingestion_timestamp timestamp_ntz, landed_at timestamp_ntz")
    out = current_products(raw)
    assert sorted(rows(out, "product_id", "name"), key=str) == sorted([(None, "n"), (None, "n"), (1, "b")], key=str)


def test_refund_leaves_earlier_version(spark):
    data = [("T1", 5.0, T0, 1), ("T1", -5.0, T0 + dt.timedelta(days=3), 1), ("T2", 0.0, T0, 2)]
    raw = spark.createDataFrame(
        [(1, "Cash", 1, 1, "Online", amt, dt.date(2021, 1, 1), txn, "Order/a.parquet", row, T0, landed)
         for txn, amt, landed, row in data],
        "customer_id bigint, payment_method string, product_id bigint, quantity bigint, store_type string, "
        "total_amount double, transaction_date date, transaction_id string, source_file_name string, "
        "source_file_row_number bigint, ingestion_timestamp timestamp_ntz, landed_at timestamp_ntz")
    assert rows(current_orders(raw), "transaction_id", "total_amount") == [("T1", 5.0)]


def test_merge_counts_laws(spark):
    wh = Warehouse(spark, sf("odd"))
    counts = audit.merge_counts(wh)
    inserted = {r["entity"]: r["n"] for r in counts.groupBy("entity").agg(F.sum("inserted").alias("n")).collect()}
    assert inserted == {"customer": wh.customers().count(), "product": wh.products().count(),
                        "order": wh.orders().count()}


def test_picking_versions_sorts_no_whole_scan(spark):
    def sorts_below_shuffle(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Sort ["), "Sort [" in plan[plan.index("Exchange "):]

    wh = Warehouse(spark, sf("sf0.001"))
    assert sorts_below_shuffle(wh.orders()) == (1, False)
    changes = clean_orders(wh.raw_orders(dedupe=False))
    target = changes.withColumn("last_updated_timestamp", F.localtimestamp()).limit(0)
    merged = upsert(spark.createDataFrame([], target.schema), changes, "transaction_id", schemas.LANDING_ORDER, F.localtimestamp())
    assert sorts_below_shuffle(merged) == (1, False)


def test_correction_log_deals_raw_rows_once(spark):
    plan = run.order_correction_log(spark, sf("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the raw rows and one of the current orders, neither after a sort of whole scans.
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any("Sort" in below for below in plan.split("Exchange hashpartitioning")[2:])
