"""Marts and audits over a handful of orders, against rows worked out by hand."""

import datetime as dt

import pytest

from shopledger.plans import audit, sales

from conftest import rows

FACT = ("transaction_id string, customer_id bigint, product_id bigint, quantity bigint, store_type string, "
        "total_amount double, transaction_date date, payment_method string")
JAN, FEB, FEB_22 = dt.date(2023, 1, 5), dt.date(2023, 2, 10), dt.date(2022, 2, 11)


def found(df):
    return rows(df, *df.columns)


def listed(*expected):
    return sorted(expected, key=repr)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        ("T1", 1, 1, 2, "Online", 10.00, JAN, "Cash"),
        ("T2", 1, 1, 1, "Online", 5.01, JAN, "Cash"),
        ("T3", 2, 2, 3, "In-Store", 30.00, FEB, "Card"),
        ("T4", 2, 1, 1, "Online", 4.99, FEB_22, "Card"),
        ("T5", None, 2, 1, "Online", 50.00, None, None),
        ("T6", 9, 9, 1, "online", 100.00, FEB, "Cash")], FACT)


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [(1, "Premium", "DE", 25, "Female", 3), (2, "Regular", "FR", 60, "Male", None), (3, "Regular", "FR", 40, "Male", 4),
         (4, "Regular", "FR", 41, "Male", 5)],
        "customer_id bigint, customer_type string, country string, age bigint, gender string, total_purchases bigint")


@pytest.fixture(scope="module")
def goods(spark):
    return spark.createDataFrame([(1, "Mug", "Home"), (2, "Pen", "Office"), (None, "Lost", "Home")],
                                 "product_id bigint, name string, category string")


def test_daily_sales(facts, people, goods):
    assert found(sales.daily_sales_analysis(facts, goods, people)) == listed(
        (JAN, 1, "Mug", "Home", 1, "Premium", 3, 15.01, 2, 15.01 / 3, 7.505),
        (FEB, 2, "Pen", "Office", 2, "Regular", 3, 30.0, 1, 10.0, 30.0),
        (FEB_22, 1, "Mug", "Home", 2, "Regular", 1, 4.99, 1, 4.99, 4.99))


def test_sales_summaries(facts):
    assert found(sales.sales_yearly_summary(facts)) == listed((2022, 1, 1, 4.99), (2023, 4, 7, 145.01))
    assert found(sales.sales_monthly_summary(facts)) == listed(
        (2022, 2, "Feb", 4.99, 1, 1), (2023, 1, "Jan", 15.01, 3, 2), (2023, 2, "Feb", 130.0, 4, 2))


def test_payment_methods_and_channels(facts):
    assert found(sales.payment_method_performance(facts)) == listed(
        ("Cash", 3, 38.34, 115.01, 50.0), ("Card", 2, 17.5, 34.99, 33.33), (None, 1, 50.0, 50.0, 16.67))
    # Customer 2 buys both online and in store, so the buyers' shares add up to more than 100.
    assert found(sales.store_channel_performance(facts)) == listed(
        ("Online", 4, 2, 17.5, 70.0, 66.67, 66.67, 35.0), ("In-Store", 1, 1, 30.0, 30.0, 16.67, 33.33, 15.0),
        ("online", 1, 1, 100.0, 100.0, 16.67, 33.33, 50.0))


RAW_ORDER = FACT + ", source_file_name string, source_file_row_number bigint, landed_at timestamp_ntz"


def raw_orders(spark, data):
    """data: (transaction, product, amount, sale date, landing day)."""
    return spark.createDataFrame(
        [(t, 1, p, 1, "Online", amount, day, "Cash", "Order/orders_node00.parquet", k, dt.datetime.combine(landed, dt.time(9)))
         for k, (t, p, amount, day, landed) in enumerate(data)], RAW_ORDER)


@pytest.fixture(scope="module")
def landed(spark):
    late = dt.date(2023, 3, 20)
    return raw_orders(spark, [
        ("A", 1, 10.0, JAN, JAN), ("A", 1, 12.0, JAN, late),            # corrected after the month closed
        ("B", 1, 20.0, JAN, JAN), ("B", 1, -5.0, JAN, FEB), ("B", 1, -20.0, JAN, late),  # refunded, the last amount counts
        ("C", 1, -7.0, JAN, JAN), ("C", 1, 7.0, JAN, FEB),              # negative before its sale: no refund
        (None, 1, 3.0, JAN, JAN), ("D", 2, 0.0, FEB, FEB), ("E", None, 1.0, None, FEB)])


def test_reconciliation_places_every_row(landed):
    assert found(audit.revenue_reconciliation(landed)) == listed(
        (2023, 9, 5, 1, 3, 20.0, 39.0), (None, 1, 0, 0, 1, 1.0, 1.0))


def test_corrections_and_restatement(landed):
    now = landed.where("total_amount > 0 and transaction_id is not null and source_file_row_number <> 0")
    log = audit.order_correction_log(landed, now)
    assert rows(log, "transaction_id", "versions", "first_amount", "last_amount", "current_amount") == [
        ("A", 2, 10.0, 12.0, 12.0), ("B", 3, 20.0, -20.0, 20.0), ("C", 2, -7.0, 7.0, 7.0)]
    # January closes on 8 February: by then A had its first amount and C had not been sold.
    assert found(audit.month_end_revenue_restatement(landed, now)) == [(dt.date(2023, 1, 1), 30.0, 39.0, 9.0, 2)]


def test_landing_delays(landed):
    assert found(audit.late_arrival_profile(landed)) == listed(
        ("node00", dt.date(2023, 1, 1), 8, 0, 74, 74, 74), ("node00", dt.date(2023, 2, 1), 1, 0, 0, 0, 0))


RAW_PRODUCT = ("product_id bigint, name string, category string, brand string, price double, stock_quantity bigint, "
               "rating double, is_active boolean, source_file_name string, source_file_row_number bigint, landed_at timestamp_ntz")


def raw_products(spark, data):
    """data: (product, price, stock, landing day)."""
    return spark.createDataFrame(
        [(p, "n", "c", "b", price, stock, 4.0, True, "Product/x.json", k, dt.datetime.combine(day, dt.time(18)))
         for k, (p, price, stock, day) in enumerate(data)], RAW_PRODUCT)
