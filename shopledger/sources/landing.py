"""The three landing feeds and the name patterns their loaders select.

A *landing* is one ``(file_name, landed_at)`` pair: the same file name landing
again at another time is a new landing.  Feeds may announce a landing twice;
the copies are identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schemas

# Landing table name and the case-sensitive file suffix each loader selects.
FEEDS = {
    "customer": ("customer_lines", ".csv"),
    "product": ("product_files", ".json"),
    "order": ("order_rows", ".parquet"),
}
LANDING_SCHEMAS = {
    "customer_lines": schemas.CUSTOMER_LINES,
    "product_files": schemas.PRODUCT_FILES,
    "order_rows": schemas.ORDER_ROWS,
}
LANDING_KEY = ["file_name", "landed_at"]


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landing table from ``folder`` with its declared columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return df.select([F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMAS[table].fields])


def read_feed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return read_landing(spark, folder, FEEDS[entity][0])


def is_selected(entity: str, file_name: Column | None = None) -> Column:
    """True when the loader's name pattern selects the file."""
    name = F.col("file_name") if file_name is None else file_name
    return name.endswith(FEEDS[entity][1])


def select_files(df: DataFrame, entity: str) -> DataFrame:
    return df.where(is_selected(entity))


def distinct_records(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with one row per landing and record ``number``, where a feed has announced a landing again.

    Only landings that hold a number twice are shuffled.  To find them, the numbers
    of a landing are marked in words of 64 bits, which hold fewer marks than rows if
    one comes twice.  Landings go by a hash here; one that shares it with a repeated
    landing is merely checked too."""
    tagged = rows.withColumn("_landing", F.xxhash64(*LANDING_KEY))
    mark = F.expr(f"shiftleft(1L, cast({number} & 63 as int))")
    repeated = F.broadcast(
        tagged.groupBy("_landing", F.shiftright(number, 6).alias("_word"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or(mark)).alias("_marks"))
        .where(F.col("_rows") > F.coalesce("_marks", F.lit(0))).select("_landing").distinct())
    once = tagged.join(repeated, "_landing", "left_anti")
    # Dealt first: removing copies within a scan task would sort all that it has read.
    again = (tagged.join(repeated, "_landing", "left_semi").repartition(*LANDING_KEY, number)
             .dropDuplicates([*LANDING_KEY, number]))
    return once.unionByName(again).drop("_landing")
