"""Order Parquet rows: typed already, so loading only selects, de-copies and adds lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.sources.landing import distinct_records, select_files


def order_rows(rows: DataFrame, loaded_at=None, dedupe: bool = True) -> DataFrame:
    """Raw order rows with lineage (plus ``landed_at``).

    Copies of one ``(file_name, landed_at, file_row)`` count once; rows that
    differ only in ``file_row`` are distinct and both load.
    """
    df = select_files(rows, "order")
    if dedupe:
        df = distinct_records(df, "file_row")
    ts = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    return df.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.ORDER_FIELDS],
        F.col("file_name").alias("source_file_name"),
        F.col("file_row").alias("source_file_row_number"),
        ts.alias("ingestion_timestamp"),
        "landed_at")
