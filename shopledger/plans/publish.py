"""Materialise every mart as a replaceable table over a refreshed warehouse.

Marts that add up are built from totals per month of sale, of which only months
that a merge has changed are computed anew (:mod:`shopledger.plans.upkeep`); the
others read the facts.  A mart that is made from another reads it as published.
Several marts are built side by side: each alone has steps too small for a cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.plans import churn, customers, forecasts, model, pricing, products, recommend, refresh, sales, tables, upkeep
from shopledger.session import scratch_path, side_by_side

CALENDAR_START, CALENDAR_DAYS, RFM_AS_OF = "2020-01-01", 1461, "2023-12-31"
MART_COMMIT = "unit string, source string"


def mart_builders(f: DataFrame, c: DataFrame, p: DataFrame, raw_products: DataFrame, raw_orders: DataFrame,
                  totals: Callable[[str], DataFrame], published: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Every mart as a function of the fact, the two dimensions, the raw rows, the
    monthly totals by name, and marts published before it by name."""
    return {
        "daily_sales_analysis": lambda: sales.daily_sales_analysis(f, p, c),
        "sales_overview": lambda: totals("overview").where(F.col("transaction_date").between(
            F.lit(CALENDAR_START).cast("date"), F.date_add(F.lit(CALENDAR_START).cast("date"), CALENDAR_DAYS - 1))),
        "sales_yearly_summary": lambda: sales.sales_yearly_summary(totals("month_totals")),
        "sales_monthly_summary": lambda: sales.sales_monthly_summary(totals("month_totals")),
        "sales_monthly_seasonality": lambda: sales.sales_monthly_seasonality(totals("month_totals")),
        "payment_method_performance": lambda: sales.payment_method_performance(totals("method_totals")),
        "store_channel_performance": lambda: sales.store_channel_performance(f),
        "country_sales_performance": lambda: sales.country_sales_performance(totals("customer_totals"), c),
        "customer_product_affinity": lambda: customers.customer_product_affinity(f, p, c),
        "customer_segment_performance": lambda: customers.customer_segment_performance(totals("customer_totals"), c),
        "age_group_spending": lambda: customers.age_group_spending(totals("customer_totals"), c),
        "demographic_sales_drivers": lambda: customers.demographic_sales_drivers(c),
        "rfm_segmentation": lambda: customers.rfm_segmentation(f, RFM_AS_OF),
        "rfm_revenue_concentration": lambda: customers.rfm_revenue_concentration(customers.rfm_scored(f, RFM_AS_OF)),
        "inactive_customers_90_days": lambda: customers.inactive_customers(f, c, 90),
        "customer_retention_cohort": lambda: customers.customer_retention_cohort(f),
        "customer_activity_trend": lambda: customers.customer_activity_trend(f, 30),
        "customer_lifecycle_snapshot": lambda: customers.customer_lifecycle_snapshot(f, 60),
        "churn_propensity": lambda: churn.churn_scores(f, c),
        "product_recommendations": lambda: recommend.product_recommendations(f, c, p),
        "product_value_performance": lambda: products.product_value_performance(f, p, 60),
        "monthly_top_revenue_category": lambda: products.monthly_top_revenue_category(f, p),
        "top_products_by_category": lambda: products.top_products_by_category(totals("product_totals"), p, 3),
        "category_revenue_share": lambda: products.category_revenue_share(totals("product_totals"), p),
        "product_revenue_contribution": lambda: products.product_revenue_contribution(totals("product_totals"), p),
        "category_pareto_analysis": lambda: products.category_pareto_analysis(totals("product_totals"), p, 80),
        "product_revenue_growth": lambda: products.product_revenue_growth(f, p, 30),
        "top_growing_products": lambda: products.top_growing_products(published("product_revenue_growth")),
        "top_declining_products": lambda: products.top_declining_products(published("product_revenue_growth")),
        "product_price_history": lambda: pricing.product_price_history(raw_products),
        "price_realization": lambda: pricing.price_realization(f, raw_products),
        "refund_rate_by_product": lambda: pricing.refund_rate_by_product(raw_orders),
        "customer_lifetime_value": lambda: forecasts.customer_lifetime_value(f, c),
        "demand_forecast": lambda: forecasts.demand_forecast(f, p),
    }


MARTS = tuple(mart_builders(*[None] * 7))
# Marts that others are made from.
SOURCES = {"top_growing_products": "product_revenue_growth", "top_declining_products": "product_revenue_growth"}


def _star_version(spark: SparkSession, warehouse: str) -> str:
    """The latest loads and merges, which say what the marts are built from."""
    return " ".join(str(tables.latest_unit(spark, f"{warehouse}/{kind}/{entity}"))
                    for kind in ("raw", "current") for entity in refresh.ENTITIES)


def _built_from(spark: SparkSession, table: str, version: str) -> str | None:
    """The unit of a mart that was built from ``version``, if there is one."""
    done = tables.committed(spark, table)
    return None if done is None else done.where(F.col("source") == version).agg(F.max("unit")).first()[0]


def publish(spark: SparkSession, warehouse: str, names: Iterable[str] = MARTS) -> DataFrame:
    """Publish ``marts/<name>`` for the named marts from the star schema and
    expose them as views; returns one row per mart with its row count.

    A mart is written anew only if a load or merge has changed the tables since
    its last version; otherwise that version stays."""
    f = refresh.star_table(spark, warehouse, "fact_orders")
    c = refresh.star_table(spark, warehouse, "dim_customer")
    p = refresh.star_table(spark, warehouse, "dim_product")
    raw_products, raw_orders = (tables.read_committed(spark, f"{warehouse}/raw/{e}", "rows") for e in ("product", "order"))
    version, brought = _star_version(spark, warehouse), set()
    locks = {name: Lock() for name in upkeep.FOLLOWERS}

    def totals(name: str) -> DataFrame:
        with locks[name]:
            if name not in brought:
                upkeep.update_follower(spark, warehouse, name)
                brought.add(name)
        return upkeep.follower(spark, warehouse, name)

    builders = mart_builders(f, c, p, raw_products, raw_orders, totals, lambda name: mart(spark, warehouse, name))

    def publish_one(name: str) -> str:
        table = f"{warehouse}/marts/{name}"
        unit = _built_from(spark, table, version)
        if unit is None:
            unit = tables.new_unit_id()
            tables.write_unit(builders[name](), table, "rows", unit)
            tables.commit(spark, table, {"unit": unit, "source": version}, MART_COMMIT)
        return f"{table}/rows/unit={unit}"

    names = list(dict.fromkeys(names))
    side_by_side(spark, publish_one, sorted({SOURCES[name] for name in names if name in SOURCES}))
    paths = side_by_side(spark, publish_one, names)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("mart"), F.lit(path).alias("path"), "rows") for name, path in zip(names, paths)]
    register_mart_views(spark, warehouse)
    return reduce(DataFrame.unionByName, counts)


def mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The latest published version of a mart; null if there is none."""
    table = f"{warehouse}/marts/{name}"
    unit = tables.latest_unit(spark, table)
    return None if unit is None else spark.read.parquet(f"{table}/rows/unit={unit}")


def register_mart_views(spark: SparkSession, warehouse: str) -> None:
    """Expose the latest version of every published mart as a temporary view of its name."""
    found = {name: mart(spark, warehouse, name) for name in MARTS}
    model.register_views(spark, {n: df for n, df in found.items() if df is not None})


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse from ``folder`` and publish every mart over it."""
    warehouse = scratch_path(spark, "warehouse")
    refresh.refresh(spark, folder, warehouse)
    return publish(spark, warehouse)


# Topic, mart, label and measure of the headline questions that ask for the largest measure.
LEADERS = (
    ("category", "category_revenue_share", "category", "revenue"),
    ("country", "country_sales_performance", "country", "total_revenue"),
    ("month", "sales_monthly_seasonality", "month_name", "average_monthly_revenue"),
    ("segment", "customer_segment_performance", "customer_segment", "total_revenue"),
    ("age_group", "age_group_spending", "customer_age_bracket", "total_spend"),
    ("payment_method", "payment_method_performance", "payment_method", "avg_order_value"),
    ("best_product", "product_revenue_contribution", "product_id", "revenue"),
)


def headline_answers(spark: SparkSession) -> DataFrame:
    """``(topic, answer, value)`` from the published marts, each read by its name; ties are all kept."""
    def answers(topic: str, rows: DataFrame, label: str, measure: str) -> DataFrame:
        return rows.select(F.lit(topic).alias("topic"), F.col(label).cast("string").alias("answer"),
                           F.col(measure).cast("double").alias("value"))

    def extreme(name: str, measure: str, pick: Callable) -> DataFrame:
        table = spark.table(name)
        return table.where(F.col(measure) == table.agg(pick(measure)).scalar())

    statuses = (spark.table("customer_lifecycle_snapshot").where(F.col("customer_id").isNotNull())
                .groupBy("customer_status").agg(F.count(F.lit(1)).alias("customers")))
    found = [answers(topic, extreme(name, measure, F.max), label, measure) for topic, name, label, measure in LEADERS]
    found += [
        answers("worst_product", extreme("product_revenue_contribution", "revenue", F.min), "product_id", "revenue"),
        answers("recent_product", spark.table("product_value_performance").where(F.col("value_rank") == 1),
                "product_id", "avg_transaction_value"),
        answers("customer_status", statuses, "customer_status", "customers")]
    return reduce(DataFrame.unionByName, found)


def business_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new warehouse from ``folder``, publish the marts the headline questions need, and answer them."""
    warehouse = scratch_path(spark, "warehouse")
    refresh.refresh(spark, folder, warehouse)
    publish(spark, warehouse, [name for _, name, _, _ in LEADERS] + ["product_value_performance", "customer_lifecycle_snapshot"])
    return headline_answers(spark)
