"""Order landings as streams, with the daily sales overview and alerts on lapsed customers kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger import schemas
from shopledger.plans import tables
from shopledger.plans.refresh import current_table
from shopledger.plans.upkeep import lapsed_customers, published_overview, update_alerts, update_overview
from shopledger.session import scratch_path
from shopledger.streaming.feeds import finish, start_ingest, start_merge


def _ingested(spark: SparkSession, folder: str) -> str:
    warehouse = scratch_path(spark, "stream")
    finish(start_ingest(spark, f"{folder.rstrip('/')}/order_rows*.parquet", warehouse, "order"))
    return warehouse


def stream_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order landings in ``folder`` into a new raw order table until
    caught up; returns the raw table."""
    table = f"{_ingested(spark, folder)}/raw/order"
    return tables.read_committed(spark, table, "rows").select(*schemas.RAW_ORDER)


def stream_merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and merge order landings as two chained streams; returns the
    current order table."""
    warehouse = _ingested(spark, folder)
    finish(start_merge(spark, warehouse, "order"))
    return current_table(spark, warehouse, "order").select(*schemas.CURRENT_ORDER)


def streaming_sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and merge order landings as streams, bringing the daily overview
    up to date after every merged batch; returns the overview."""
    warehouse = _ingested(spark, folder)
    finish(start_merge(spark, warehouse, "order", then=lambda: update_overview(spark, warehouse)))
    return published_overview(spark, warehouse)


def lapsed_customer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and merge order landings as streams, renewing the alerts on customers
    without a purchase for over 90 days after every merged batch; returns the alerts."""
    warehouse = _ingested(spark, folder)
    finish(start_merge(spark, warehouse, "order", then=lambda: update_alerts(spark, warehouse)))
    return lapsed_customers(spark, warehouse)
