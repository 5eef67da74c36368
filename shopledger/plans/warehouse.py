"""Cleaning rules and batch merges from raw rows to current-state tables.

``Warehouse`` wires the three landing feeds of one folder to their raw rows,
current-state tables and star-schema views, lazily: nothing runs until a
mart or a write asks for rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.functions.cleansing import (floor_price, floor_stock, floor_total_purchases,
                                            normalize_customer_type, normalize_gender,
                                            valid_age, valid_rating)
from shopledger.operators.latest import latest_by_key
from shopledger.sources.customers import customer_rejects, customer_rows, parse_customer_lines
from shopledger.sources.landing import read_feed
from shopledger.sources.orders import order_rows
from shopledger.sources.products import parse_product_files, product_rejects, product_rows

ORDER = schemas.LANDING_ORDER


def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop rows without id or email; normalise type and gender; null
    impossible ages; floor purchase counts at 0.  Other fields pass as they are."""
    return raw.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id", "name", "email", "country",
        normalize_customer_type(F.col("customer_type")).alias("customer_type"),
        "registration_date",
        valid_age(F.col("age")).alias("age"),
        normalize_gender(F.col("gender")).alias("gender"),
        floor_total_purchases(F.col("total_purchases")).alias("total_purchases"),
        *ORDER)


def clean_products(raw: DataFrame) -> DataFrame:
    """Floor negative prices and stock, zero impossible ratings; drop nothing."""
    return raw.select(
        "product_id", "name", "category", "brand",
        floor_price(F.col("price")).alias("price"),
        floor_stock(F.col("stock_quantity")).alias("stock_quantity"),
        valid_rating(F.col("rating")).alias("rating"),
        "is_active", *ORDER)


def passes_order_rules() -> Column:
    return F.col("transaction_id").isNotNull() & (F.col("total_amount") > 0)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Keep rows with a transaction id and a positive amount."""
    return raw.where(passes_order_rules()).select(
        *[c for c in schemas.CURRENT_ORDER if c != "last_updated_timestamp"], *ORDER)


def _stamp(df: DataFrame, merged_at, columns: list[str]) -> DataFrame:
    ts = F.localtimestamp() if merged_at is None else F.lit(merged_at).cast("timestamp_ntz")
    return df.withColumn("last_updated_timestamp", ts).select(*columns)


def current_customers(raw: DataFrame, merged_at=None, keep_order: bool = False) -> DataFrame:
    """One row per customer: the latest surviving row by landing order."""
    fields = [c for c in schemas.CURRENT_CUSTOMER if c != "last_updated_timestamp"]
    latest = latest_by_key(clean_customers(raw), "customer_id", ORDER, fields + ORDER)
    return _stamp(latest, merged_at, schemas.CURRENT_CUSTOMER + (ORDER if keep_order else []))


def current_products(raw: DataFrame, merged_at=None, keep_order: bool = False) -> DataFrame:
    """One row per product id, plus every row whose product id is null."""
    fields = [c for c in schemas.CURRENT_PRODUCT if c != "last_updated_timestamp"]
    cleaned = clean_products(raw)
    latest = latest_by_key(cleaned, "product_id", ORDER, fields + ORDER)
    loose = cleaned.where(F.col("product_id").isNull()).select(*fields, *ORDER)
    return _stamp(latest.unionByName(loose), merged_at,
                  schemas.CURRENT_PRODUCT + (ORDER if keep_order else []))


def current_orders(raw: DataFrame, merged_at=None, keep_order: bool = False) -> DataFrame:
    """One row per transaction id: the latest row that passes the order rules."""
    fields = [c for c in schemas.CURRENT_ORDER if c != "last_updated_timestamp"]
    latest = latest_by_key(clean_orders(raw), "transaction_id", ORDER, fields + ORDER)
    return _stamp(latest, merged_at, schemas.CURRENT_ORDER + (ORDER if keep_order else []))


class Warehouse:
    """Raw rows, current-state tables and star schema over one landing folder."""

    def __init__(self, spark: SparkSession, folder: str, loaded_at=None):
        self.spark = spark
        self.folder = folder
        self.loaded_at = loaded_at

    # Landing feeds -------------------------------------------------------
    def feed(self, entity: str) -> DataFrame:
        return read_feed(self.spark, self.folder, entity)

    def parsed_customers(self, dedupe: bool = True) -> DataFrame:
        return parse_customer_lines(self.feed("customer"), dedupe=dedupe)

    def parsed_products(self) -> tuple[DataFrame, DataFrame]:
        return parse_product_files(self.feed("product"))

    # Raw (bronze) rows ---------------------------------------------------
    def raw_customers(self, dedupe: bool = True) -> DataFrame:
        return customer_rows(self.parsed_customers(dedupe), self.loaded_at)

    def raw_products(self) -> DataFrame:
        return product_rows(self.parsed_products()[0], self.loaded_at)

    def raw_orders(self, dedupe: bool = True) -> DataFrame:
        return order_rows(self.feed("order"), self.loaded_at, dedupe=dedupe)

    def rejects(self) -> DataFrame:
        elements, files = self.parsed_products()
        return customer_rejects(self.parsed_customers()).unionByName(product_rejects(elements, files))

    # Current state (silver) ----------------------------------------------
    # Picking the latest version is insensitive to identical copies, so the
    # customer and order merges skip the copy removal the loaders do.
    def customers(self, keep_order: bool = False) -> DataFrame:
        return current_customers(self.raw_customers(dedupe=False), keep_order=keep_order)

    def products(self, keep_order: bool = False) -> DataFrame:
        return current_products(self.raw_products(), keep_order=keep_order)

    def orders(self, keep_order: bool = False) -> DataFrame:
        return current_orders(self.raw_orders(dedupe=False), keep_order=keep_order)

    def keyed_products(self) -> DataFrame:
        """Current products that a fact can join to (non-null id)."""
        return self.products().where(F.col("product_id").isNotNull())
