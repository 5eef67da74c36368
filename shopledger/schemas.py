"""Declared schemas of every layer.  Nothing is ever inferred."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Landing tables: what the three feeds deliver.
CUSTOMER_LINES = _struct(("file_name", StringType()), ("landed_at", TimestampNTZType()),
                         ("line_no", LongType()), ("line", StringType()))
PRODUCT_FILES = _struct(("file_name", StringType()), ("landed_at", TimestampNTZType()),
                        ("content", StringType()))
ORDER_ROWS = _struct(("file_name", StringType()), ("landed_at", TimestampNTZType()),
                     ("file_row", LongType()), ("customer_id", LongType()),
                     ("payment_method", StringType()), ("product_id", LongType()),
                     ("quantity", LongType()), ("store_type", StringType()),
                     ("total_amount", DoubleType()), ("transaction_date", DateType()),
                     ("transaction_id", StringType()))

# Business fields of each entity, in the order the loaders bind them.
CUSTOMER_FIELDS = _struct(("customer_id", LongType()), ("name", StringType()),
                          ("email", StringType()), ("country", StringType()),
                          ("customer_type", StringType()), ("registration_date", DateType()),
                          ("age", LongType()), ("gender", StringType()),
                          ("total_purchases", LongType()))
PRODUCT_FIELDS = _struct(("product_id", LongType()), ("name", StringType()),
                         ("category", StringType()), ("brand", StringType()),
                         ("price", DoubleType()), ("stock_quantity", LongType()),
                         ("rating", DoubleType()), ("is_active", BooleanType()))
ORDER_FIELDS = _struct(("customer_id", LongType()), ("payment_method", StringType()),
                       ("product_id", LongType()), ("quantity", LongType()),
                       ("store_type", StringType()), ("total_amount", DoubleType()),
                       ("transaction_date", DateType()), ("transaction_id", StringType()))

LINEAGE = ["source_file_name", "source_file_row_number", "ingestion_timestamp"]

# Raw (bronze) tables: business fields then lineage.  The loaders also carry
# ``landed_at`` so later merges can order versions by landing.
RAW_CUSTOMER = [f.name for f in CUSTOMER_FIELDS] + LINEAGE
RAW_PRODUCT = [f.name for f in PRODUCT_FIELDS] + LINEAGE
RAW_ORDER = [f.name for f in ORDER_FIELDS] + LINEAGE

# Current-state (silver) tables.
CURRENT_CUSTOMER = [f.name for f in CUSTOMER_FIELDS] + ["last_updated_timestamp"]
CURRENT_PRODUCT = [f.name for f in PRODUCT_FIELDS] + ["last_updated_timestamp"]
CURRENT_ORDER = ["transaction_id", "customer_id", "product_id", "quantity", "store_type",
                 "total_amount", "transaction_date", "payment_method", "last_updated_timestamp"]

# Star schema (gold) column orders.
DIM_CUSTOMER = CURRENT_CUSTOMER
DIM_PRODUCT = ["product_id", "name", "category", "price", "brand", "stock_quantity",
               "rating", "is_active", "last_updated_timestamp"]
FACT_ORDERS = ["transaction_id", "transaction_date", "customer_id", "product_id", "quantity",
               "store_type", "payment_method", "total_amount", "last_updated_timestamp"]

# Order in which merges pick the latest version of a key.
LANDING_ORDER = ["landed_at", "source_file_name", "source_file_row_number"]
