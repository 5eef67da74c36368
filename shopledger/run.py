"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

The landing folder holds ``customer_lines.parquet``, ``product_files.parquet``
and ``order_rows.parquet``.  Batch jobs rebuild the raw rows and current-state
tables from the whole feeds on the fly; :mod:`shopledger.plans.refresh`
keeps materialised tables up to date incrementally instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger import schemas
from shopledger.plans import audit, customers, forecasts, history, landing_check, model, pricing, products, recommend, sales
from shopledger.plans.warehouse import Warehouse
from shopledger.session import scratch_path

# Sales dates covered by the default calendar dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 1461
# Reference date of the RFM recency measure.
RFM_AS_OF = "2023-12-31"


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


def _stored_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current orders, merged once into a table of their own, for jobs that read
    them several times: first for the latest date or the known ids, then again."""
    path = scratch_path(spark, "orders")
    _wh(spark, folder).orders().select(*columns).write.parquet(path)
    return spark.read.parquet(path)


# Loading ----------------------------------------------------------------------
def load_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_customers().select(*schemas.RAW_CUSTOMER)


def load_product_files(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_products().select(*schemas.RAW_PRODUCT)


def load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_orders().select(*schemas.RAW_ORDER)


def landing_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return audit.landing_file_listing(_wh(spark, folder))


def landing_preview(spark: SparkSession, folder: str) -> DataFrame:
    return audit.landing_preview(_wh(spark, folder))


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_rejects(_wh(spark, folder))


def load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_audit_by_file(_wh(spark, folder))


def landing_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return landing_check.landing_contract_check(wh.feed("customer"), wh.feed("product"))


# Current state and star schema ---------------------------------------------------
def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).customers()


def merge_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).products()


def merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).orders()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_customer(_wh(spark, folder).customers())


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_product(_wh(spark, folder).products())


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return model.fact_orders(_wh(spark, folder).orders())


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return model.sales_calendar(_wh(spark, folder).orders())


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.merge_counts(_wh(spark, folder))


# Sales marts ----------------------------------------------------------------------
def daily_sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return sales.daily_sales_analysis(wh.orders(), wh.products(), wh.customers())


def sales_overview_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_overview_by_day(_wh(spark, folder).orders())


def sales_overview_in_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_overview_in_calendar(_wh(spark, folder).orders(), CALENDAR_START, CALENDAR_DAYS)


def sales_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_yearly_summary(_wh(spark, folder).orders())


def sales_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_monthly_summary(_wh(spark, folder).orders())


def sales_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_monthly_seasonality(_wh(spark, folder).orders())


def payment_method_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_method_performance(_wh(spark, folder).orders())


def store_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_channel_performance(_wh(spark, folder).orders())


def country_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return sales.country_sales_performance(wh.orders(), wh.customers())


def approx_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_sales_overview(_wh(spark, folder).orders())


# Customer marts -------------------------------------------------------------------
def customer_product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return customers.customer_product_affinity(wh.orders(), wh.products(), wh.customers())


def customer_segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return customers.customer_segment_performance(wh.orders(), wh.customers())


def age_group_spending(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return customers.age_group_spending(wh.orders(), wh.customers())


def demographic_sales_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.demographic_sales_drivers(_wh(spark, folder).customers())


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segmentation(_wh(spark, folder).orders(), RFM_AS_OF)


def approx_rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_rfm_segmentation(_wh(spark, folder).orders(), RFM_AS_OF)


def rfm_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_revenue_concentration(customers.rfm_scored(_wh(spark, folder).orders(), RFM_AS_OF))


def inactive_customers_90_days(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return customers.inactive_customers(
        _stored_orders(spark, folder, "customer_id", "transaction_date"), wh.customers(), 90)


def customer_retention_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention_cohort(_wh(spark, folder).orders())


def customer_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity_trend(_stored_orders(spark, folder, "customer_id", "transaction_date"), 30)


def customer_lifecycle_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifecycle_snapshot(
        _stored_orders(spark, folder, "customer_id", "transaction_date", "total_amount"), 60)


# Product marts ------------------------------------------------------------------
def product_value_performance(spark: SparkSession, folder: str) -> DataFrame:
    orders = _stored_orders(spark, folder, "product_id", "transaction_date", "total_amount", "quantity")
    return products.product_value_performance(orders, _wh(spark, folder).products(), 60)


def monthly_top_revenue_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return products.monthly_top_revenue_category(wh.orders(), wh.products())


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return products.top_products_by_category(wh.orders(), wh.products(), 3)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return products.category_revenue_share(wh.orders(), wh.products())


def product_revenue_contribution(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return products.product_revenue_contribution(wh.orders(), wh.products())


def category_pareto_analysis(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return products.category_pareto_analysis(wh.orders(), wh.products(), 80)


def product_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    orders = _stored_orders(spark, folder, "product_id", "transaction_date", "total_amount")
    return products.product_revenue_growth(orders, _wh(spark, folder).products(), 30)


def top_growing_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_growing_products(product_revenue_growth(spark, folder))


def top_declining_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_declining_products(product_revenue_growth(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.product_price_history(_wh(spark, folder).raw_products())


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return pricing.price_realization(wh.orders(), wh.raw_products())


def refund_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.refund_rate_by_product(_wh(spark, folder).raw_orders(dedupe=False))


# Forecasts --------------------------------------------------------------------------
def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    orders = _stored_orders(spark, folder, "customer_id", "transaction_date", "total_amount")
    return forecasts.customer_lifetime_value(orders, _wh(spark, folder).customers())


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    orders = _stored_orders(spark, folder, "product_id", "transaction_date", "quantity")
    return forecasts.demand_forecast(orders, _wh(spark, folder).products())


# Audits -----------------------------------------------------------------------------
def order_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return audit.order_correction_log(wh.raw_orders(dedupe=False), wh.orders())


def orphan_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    orders = _stored_orders(spark, folder, "transaction_id", "customer_id", "product_id", "transaction_date", "total_amount")
    return audit.orphan_orders_report(orders, wh.customers(), wh.products())


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.revenue_reconciliation(_wh(spark, folder).raw_orders())


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrival_profile(_wh(spark, folder).raw_orders())


def month_end_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return audit.month_end_revenue_restatement(wh.raw_orders(dedupe=False), wh.orders(keep_order=True))


def sales_overview_joined_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_overview_joined_calendar(spark, _wh(spark, folder).orders(), CALENDAR_START, CALENDAR_DAYS)


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from shopledger.plans.churn import churn_scores
    wh = _wh(spark, folder)
    return churn_scores(wh.orders(), wh.customers())


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer that they have not bought but are likely to want."""
    wh = _wh(spark, folder)
    return recommend.product_recommendations(_stored_orders(spark, folder, "customer_id", "product_id"), wh.customers(), wh.products())


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's record with the time it was valid."""
    return history.customer_history(_wh(spark, folder).raw_customers(dedupe=False))


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the current order table, landing day by landing day."""
    return history.order_change_feed(_wh(spark, folder).raw_orders(dedupe=False))
