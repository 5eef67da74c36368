"""Sales and trend marts over the order fact.

``facts`` is the current order table (one row per transaction id), so a
count of rows is a count of distinct transactions.  Facts are aggregated to
the grain of a dimension key before they meet the dimension: the join then
sees one row per key, however skewed the facts are.

Where a docstring says *facts or totals*, the function also takes the totals of
parts of the facts, such as months, from the function that it aggregates with.
They add up to the same result, so a mart need not read facts that have not changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.money import as_double, money_sum, r2, r2_div, r2_pct, ratio
from shopledger.plans.model import dim_date


# Divisible by every number of years up to twenty.
COMMON_YEARS = 232_792_560


def add_up(totals: DataFrame, *keys: str) -> DataFrame | None:
    """Totals of parts of the facts summed by key; null for facts, which have no ``_transactions``."""
    if "_transactions" not in totals.columns:
        return None
    measures = [c for c in totals.columns if c.startswith("_")]
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])


def _measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("_transactions"), money_sum("total_amount").alias("_revenue"),
            F.count("total_amount").alias("_amounts")]


def daily_sales_analysis(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per day, product and customer: units, value, transactions and averages."""
    per_key = facts.groupBy("transaction_date", "product_id", "customer_id").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("_sales"),
        F.count(F.lit(1)).alias("num_transactions"))
    p = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), F.col("category").alias("product_category"))
    c = customers.select("customer_id", "customer_type")
    joined = per_key.join(p, "product_id").join(c, "customer_id")
    return joined.select(
        "transaction_date", "product_id", "product_name", "product_category",
        "customer_id", "customer_type", "total_quantity",
        as_double(F.col("_sales")).alias("total_sales"),
        "num_transactions",
        ratio(F.col("_sales"), F.col("total_quantity")).alias("avg_price_per_unit"),
        ratio(F.col("_sales"), F.col("num_transactions")).alias("avg_transaction_value"))


def _overview(facts: DataFrame) -> DataFrame:
    return facts.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_n")).select(
        "transaction_date", "total_orders", "total_customers", "total_quantity",
        r2(F.col("_revenue")).alias("total_revenue"),
        r2_div(F.col("_revenue"), F.col("_n")).alias("avg_order_value"))


def sales_overview_by_day(facts: DataFrame) -> DataFrame:
    """Per day: orders, buyers, units, revenue and mean order value; a null
    date is a day of its own."""
    return _overview(facts)


def sales_overview_in_calendar(facts: DataFrame, start: str = "2020-01-01", days: int = 1461) -> DataFrame:
    """The overview restricted to days of the calendar ``dim_date(start, days)``.

    The calendar is gapless, so membership is a range test; it prunes Parquet
    row groups instead of joining a generated table."""
    first = F.lit(start).cast("date")
    last = F.date_add(first, days - 1)
    d = F.col("transaction_date")
    return _overview(facts.where((d >= first) & (d <= last)))


def sales_overview_joined_calendar(spark: SparkSession, facts: DataFrame, start: str = "2020-01-01",
                                   days: int = 1461) -> DataFrame:
    """The same result by a join to the calendar dimension, whose size is the
    ``days`` parameter, so it is broadcast."""
    cal = F.broadcast(dim_date(spark, start, days).select(F.col("date_day").alias("transaction_date")))
    return _overview(facts.join(cal, "transaction_date", "left_semi"))


def per_month(facts: DataFrame, *part: str) -> DataFrame:
    """Facts or totals to one row per year and month of sale; undated facts are dropped."""
    keys = ["year", "month_number", *part]
    return add_up(facts, *keys) or facts.where(F.col("transaction_date").isNotNull()).groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month_number"), *part).agg(
        *_measures(), F.sum("quantity").alias("_units"))


def _month_name(month: str) -> Column:
    return F.date_format(F.make_date(F.lit(2000), F.col(month), F.lit(1)), "MMM").alias("month_name")


def sales_yearly_summary(facts: DataFrame) -> DataFrame:
    """Per year, from facts or totals of :func:`per_month`: transactions, units and revenue."""
    return per_month(facts).groupBy("year").agg(
        F.sum("_transactions").alias("total_transactions"), F.sum("_units").alias("total_units_sold"),
        as_double(F.sum("_revenue")).alias("total_revenue"))


def sales_monthly_summary(facts: DataFrame) -> DataFrame:
    """Per year and month, from facts or totals of :func:`per_month`: revenue, units and transactions."""
    return per_month(facts).select(
        "year", "month_number", _month_name("month_number"), as_double(F.col("_revenue")).alias("total_revenue"),
        F.col("_units").alias("total_units_sold"), F.col("_transactions").alias("total_transactions"))


def sales_monthly_seasonality(facts: DataFrame) -> DataFrame:
    """Mean revenue of each calendar month over the years it sold in, its
    share of the sum of those means, and the rank of the rounded share.
    Takes facts or totals of :func:`per_month`."""
    years = F.count(F.lit(1))
    per_calendar_month = per_month(facts).groupBy(F.col("month_number").alias("month")).agg(
        (as_double(F.sum("_revenue")) / years).alias("average_monthly_revenue"),
        # The mean as an exact multiple of a fraction that all months share.
        (F.sum("_revenue").cast("decimal(26,2)") * F.floor(F.lit(COMMON_YEARS) / years).cast("decimal(10,0)")).alias("_mean"))
    # At most twelve rows: a window over all of them is cheap.
    everything = Window.partitionBy()
    shares = per_calendar_month.withColumn(
        "percentage_revenue",
        r2_pct(F.col("_mean"), F.sum("_mean").over(everything)))
    return shares.select(
        _month_name("month"), "average_monthly_revenue", "percentage_revenue",
        F.rank().over(Window.orderBy(F.col("percentage_revenue").desc()))
        .cast("bigint").alias("monthly_revenue_rank"))


def per_method(facts: DataFrame, *part: str) -> DataFrame:
    """Facts or totals to one row per payment method."""
    return add_up(facts, "payment_method", *part) or facts.groupBy("payment_method", *part).agg(*_measures())


def payment_method_performance(facts: DataFrame) -> DataFrame:
    """Per payment method as stored: transactions, mean order, revenue and
    share of all transactions, from facts or totals of :func:`per_method`.
    Methods are few, so the share's grand total is a window over the
    aggregated rows."""
    everything = Window.partitionBy()
    return per_method(facts).select(
        "payment_method", F.col("_transactions").alias("total_transactions"),
        r2_div(F.col("_revenue"), F.col("_amounts")).alias("avg_order_value"),
        r2(F.col("_revenue")).alias("total_revenue"),
        r2_pct(F.col("_transactions"), F.sum("_transactions").over(everything))
        .alias("transaction_share_percent"))


def store_channel_performance(facts: DataFrame) -> DataFrame:
    """Per sales channel as stored: transactions, buyers, mean order, revenue and shares.

    Facts are first reduced to one row per channel and buyer.  A buyer of
    several channels is counted once, at the first of them, for the number of
    all buyers that the buyers' shares are taken of."""
    pairs = facts.groupBy("store_type", "customer_id").agg(
        F.count(F.lit(1)).alias("_transactions"), money_sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_amounts"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("store_type"))
    per_channel = pairs.withColumn("_place", place).groupBy("store_type").agg(
        F.sum("_transactions").alias("total_transactions"),
        F.count("customer_id").alias("total_customers"),
        F.count_if((F.col("_place") == 1) & F.col("customer_id").isNotNull()).alias("_new"),
        F.sum("_revenue").alias("_revenue"), F.sum("_amounts").alias("_n"))
    everything = Window.partitionBy()
    return per_channel.select(
        "store_type", "total_transactions", "total_customers",
        r2_div(F.col("_revenue"), F.col("_n")).alias("avg_order_value"),
        r2(F.col("_revenue")).alias("total_revenue"),
        r2_pct(F.col("total_transactions"), F.sum("total_transactions").over(everything))
        .alias("transaction_share_percent"),
        r2_pct(F.col("total_customers"), F.sum("_new").over(everything)).alias("customer_share_percent"),
        r2_pct(F.col("_revenue"), F.sum("_revenue").over(everything)).alias("revenue_share_percent"))


def per_customer(facts: DataFrame, *part: str) -> DataFrame:
    """Facts or totals to one row per customer id (null ids dropped), the
    grain at which they meet the customer dimension."""
    known = facts.where(F.col("customer_id").isNotNull())
    return add_up(known, "customer_id", *part) or known.groupBy("customer_id", *part).agg(*_measures())


def country_sales_performance(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country: buyers, transactions, mean order, revenue, shares
    and the rank of the rounded revenue, from facts or totals of :func:`per_customer`."""
    joined = per_customer(facts).join(customers.select("customer_id", "country"), "customer_id")
    per_country = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("_transactions").alias("total_transactions"),
        F.sum("_revenue").alias("_revenue"),
        F.sum("_amounts").alias("_n"))
    rounded = per_country.withColumn("_rounded", F.round("_revenue", 2))
    everything = Window.partitionBy()
    return rounded.select(
        "country", "total_customers", "total_transactions",
        r2_div(F.col("_revenue"), F.col("_n")).alias("avg_order_value"),
        as_double(F.col("_rounded")).alias("total_revenue"),
        r2_pct(F.col("total_customers"), F.sum("total_customers").over(everything))
        .alias("percentage_total_customers"),
        r2_pct(F.col("_rounded"), F.sum("_rounded").over(everything)).alias("percentage_total_revenue"),
        F.rank().over(Window.orderBy(F.col("_rounded").desc())).cast("bigint").alias("revenue_rank"))


def approx_sales_overview(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The daily overview with HyperLogLog++ estimates of the distinct order
    and buyer counts.  Register merges are order-independent, so reruns agree."""
    return facts.groupBy("transaction_date").agg(
        F.approx_count_distinct("transaction_id", rsd).alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("_revenue"),
        F.count("total_amount").alias("_n")).select(
        "transaction_date", "total_orders", "total_customers", "total_quantity",
        r2(F.col("_revenue")).alias("total_revenue"),
        r2_div(F.col("_revenue"), F.col("_n")).alias("avg_order_value"))
