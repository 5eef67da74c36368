"""Accounting over the landing feeds and the merges: what landed, what
loaded, what was rejected, corrected, orphaned, restated or merged when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.functions.money import as_double, money, money_sum
from shopledger.plans.warehouse import (Warehouse, clean_customers, clean_orders, clean_products,
                                        passes_order_rules)
from shopledger.sources.customers import parse_customer_lines
from shopledger.sources.landing import distinct_records, is_selected, select_files
from shopledger.sources.products import product_outcomes

ORDER = schemas.LANDING_ORDER


def _landing_summary(rows: DataFrame, record: str | None, entity: str) -> DataFrame:
    if record is None:
        per_landing = rows.groupBy("file_name", "landed_at").agg(
            F.lit(None).cast("bigint").alias("records"), F.count(F.lit(1)).alias("copies"))
    else:
        per_record = rows.groupBy("file_name", "landed_at", record).agg(F.count(F.lit(1)).alias("_n"))
        per_landing = per_record.groupBy("file_name", "landed_at").agg(
            F.count(F.lit(1)).alias("records"), F.min_by("_n", record).alias("copies"))
    return per_landing.select(
        F.lit(entity).alias("entity"), "file_name", "landed_at", "records",
        is_selected(entity).alias("selected"), "copies")


def landing_file_listing(wh: Warehouse) -> DataFrame:
    """One row per landing of any feed: records, whether the loader's name
    pattern selects it, and how often it was announced."""
    return (_landing_summary(wh.feed("customer"), "line_no", "customer")
            .unionByName(_landing_summary(wh.feed("product"), None, "product"))
            .unionByName(_landing_summary(wh.feed("order"), "file_row", "order")))


def landing_preview(wh: Warehouse, n: int = 10, file_name: str | None = None) -> DataFrame:
    """Up to ``n`` records of each landed file (or of ``file_name``), parsed
    by the feed's format but not loaded or validated.  Each record is shown
    as JSON text of its fields."""
    def pick(df: DataFrame) -> DataFrame:
        return df if file_name is None else df.where(F.col("file_name") == file_name)

    lines = pick(wh.feed("customer")).where(F.col("line_no") > 1).dropDuplicates(
        ["file_name", "landed_at", "line_no"])
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    named = F.struct(*[F.get(fields, i).alias(f.name) for i, f in enumerate(schemas.CUSTOMER_FIELDS)])
    first = Window.partitionBy("file_name", "landed_at").orderBy("line_no")
    customers = (lines.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= n)
                 .select(F.lit("customer").alias("entity"), "file_name", "landed_at",
                         (F.col("line_no") - 1).alias("record_no"), F.to_json(named).alias("record")))

    files = pick(wh.feed("product")).dropDuplicates(["file_name", "landed_at"])
    doc = F.try_parse_json("content")
    elements = F.when(F.schema_of_variant(doc).startswith("ARRAY"),
                      F.variant_get(doc, "$", "array<variant>")).otherwise(F.array(doc))
    products = (files.select("file_name", "landed_at", F.posexplode(F.slice(elements, 1, n)).alias("_pos", "_e"))
                .select(F.lit("product").alias("entity"), "file_name", "landed_at",
                        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
                        F.to_json("_e").alias("record")))

    rows = distinct_records(pick(wh.feed("order")), "file_row")
    first_rows = Window.partitionBy("file_name", "landed_at").orderBy("file_row")
    order_fields = F.struct(*[f.name for f in schemas.ORDER_FIELDS])
    orders = (rows.withColumn("_rn", F.row_number().over(first_rows)).where(F.col("_rn") <= n)
              .select(F.lit("order").alias("entity"), "file_name", "landed_at",
                      F.col("file_row").alias("record_no"), F.to_json(order_fields).alias("record")))
    return customers.unionByName(products).unionByName(orders)


def load_rejects(wh: Warehouse) -> DataFrame:
    """Every customer line and product element or file the loaders skip."""
    return wh.rejects()


def load_audit_by_file(wh: Warehouse) -> DataFrame:
    """Records read, loaded and rejected per selected landing, from one pass over each feed."""
    accepted = F.col("reason").isNull()

    def per_landing(entity: str, records: DataFrame, is_record: Column, bad_file: Column) -> DataFrame:
        bad = F.bool_or(bad_file)
        return records.groupBy("file_name", "landed_at").agg(
            F.count_if(is_record).alias("records_read"), F.count_if(is_record & accepted).alias("records_loaded"),
            (F.count_if(is_record & ~accepted) + bad.cast("bigint")).alias("records_rejected"),
            bad.alias("file_rejected")).select(F.lit(entity).alias("entity"), "*")

    lines = parse_customer_lines(wh.feed("customer"), first_line=1)
    customers = per_landing("customer", lines, F.col("line_no") > 1, F.lit(False))
    products = per_landing("product", product_outcomes(wh.feed("product")), F.col("record_no").isNotNull(), F.col("bad_json"))

    rows = select_files(wh.feed("order"), "order")
    orders = rows.groupBy("file_name", "landed_at").agg(
        F.count_distinct("file_row").alias("records_read")).select(
        F.lit("order").alias("entity"), "file_name", "landed_at", "records_read",
        F.col("records_read").alias("records_loaded"), F.lit(0).cast("bigint").alias("records_rejected"),
        F.lit(False).alias("file_rejected"))
    return customers.unionByName(products).unionByName(orders)


def order_correction_log(raw_orders: DataFrame, current: DataFrame) -> DataFrame:
    """Transactions sent in two or more different versions: first and last
    landing, first and last amount, and the amount now current.

    Rows are dealt by transaction once, before any is compared: few repeat within
    a scan task, so a sort there would cost its whole size and drop next to nothing."""
    version = F.struct(*[f.name for f in schemas.ORDER_FIELDS])
    ordering = F.struct(*ORDER)
    dealt = raw_orders.where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    per_txn = dealt.groupBy("transaction_id").agg(
        F.count_distinct(version).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("total_amount", ordering).alias("first_amount"),
        F.max_by("total_amount", ordering).alias("last_amount"))
    now = current.select("transaction_id", F.col("total_amount").alias("current_amount"))
    return per_txn.where(F.col("versions") >= 2).join(now, "transaction_id", "left").select(
        "transaction_id", "versions", "first_landed_at", "last_landed_at",
        "first_amount", "last_amount", "current_amount")


def orphan_orders_report(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose customer or product has no current master row.

    Missing ids are found among the distinct ones, so the busiest accounts
    never meet in one task; orders then join the short lists of missing ids.
    ``facts`` is read three times and is best a stored table."""
    def missing(key: str, masters: DataFrame) -> DataFrame:
        return (facts.select(key).distinct().join(masters.select(key), key, "left_anti")
                .where(F.col(key).isNotNull()).withColumn(f"_no_{key}", F.lit(True)))

    checked = (facts.join(missing("customer_id", customers), "customer_id", "left")
               .join(missing("product_id", products), "product_id", "left"))
    return checked.select(
        "transaction_id", "customer_id", "product_id", "transaction_date", "total_amount",
        (F.col("customer_id").isNull() | F.col("_no_customer_id").isNotNull()).alias("missing_customer"),
        (F.col("product_id").isNull() | F.col("_no_product_id").isNotNull()).alias("missing_product")).where(
        F.col("missing_customer") | F.col("missing_product"))


def classify_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """Label each raw order row ``dropped``, ``superseded`` or ``current``, in one pass.

    Only rows that pass the order rules compete for being current; the others
    are spread by their place of landing, so they never meet in one task."""
    passes = F.coalesce(passes_order_rules(), F.lit(False))
    versions = Window.partitionBy(F.when(passes, F.col("transaction_id")), F.when(~passes, F.xxhash64(*ORDER)))
    newest_first = F.row_number().over(versions.orderBy(*[F.col(c).desc() for c in ORDER]))
    return raw_orders.withColumn("_newest", newest_first).withColumn(
        "_status", F.when(~passes, "dropped").when(F.col("_newest") == 1, "current").otherwise("superseded"))


def revenue_reconciliation(raw_orders: DataFrame) -> DataFrame:
    """Per sales year of the row: raw rows split into dropped, superseded and
    current, with raw and current amounts."""
    classified = classify_raw_orders(raw_orders)
    amount = money("total_amount")
    status = F.col("_status")
    return classified.groupBy(F.year("transaction_date").alias("year")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(status == "dropped").alias("dropped_rows"),
        F.count_if(status == "superseded").alias("superseded_rows"),
        F.count_if(status == "current").alias("current_rows"),
        as_double(F.sum(amount)).alias("raw_amount"),
        as_double(F.sum(F.when(status == "current", amount))).alias("current_amount")).select(
        "year", "raw_rows", "dropped_rows", "superseded_rows", "current_rows",
        "raw_amount", F.coalesce("current_amount", F.lit(0.0)).alias("current_amount"))


def late_arrival_profile(raw_orders: DataFrame) -> DataFrame:
    """How many days after the sale rows land, per file source and sales month.

    Rows are counted per delay first; the percentiles are then exact and read
    from a few hundred counts a group instead of its rows."""
    name = F.col("source_file_name")
    source = F.when(name.contains("_"), F.regexp_replace(F.substring_index(name, "_", -1), r"\.parquet\z", ""))
    delays = raw_orders.where(F.col("transaction_date").isNotNull()).groupBy(
        source.alias("source"), F.trunc("transaction_date", "month").alias("sales_month"),
        F.datediff(F.to_date("landed_at"), F.col("transaction_date")).alias("_days")).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy("source", "sales_month")
    upto = F.sum("_rows").over(group.orderBy("_days"))
    counted = delays.withColumn("_upto", upto).withColumn("_all", F.sum("_rows").over(group))

    def percentile(percent: int) -> Column:
        reached = F.col("_upto") * 100 >= F.col("_all") * percent
        return F.min(F.when(reached, F.col("_days"))).alias(f"p{percent}_days")

    return counted.groupBy("source", "sales_month").agg(
        F.sum("_rows").alias("landed_rows"), percentile(50), percentile(90), percentile(99),
        F.max("_days").alias("max_days"))


def month_close(month: Column) -> Column:
    """00:00 on the eighth day of the month after ``month``."""
    return F.date_add(F.add_months(month, 1), 7).cast("timestamp_ntz")


def next_close(ts: Column) -> Column:
    """The first month close strictly after ``ts``: 00:00 on the eighth day of
    its month, or of the next month once that has passed."""
    first = F.trunc(F.to_date(ts), "month")
    this_close = F.date_add(first, 7).cast("timestamp_ntz")
    return F.when(ts < this_close, this_close).otherwise(month_close(first))


def month_end_revenue_restatement(raw_orders: DataFrame, current: DataFrame) -> DataFrame:
    """Each sales month's revenue as known at its close against now.

    The version of a transaction current at close C is the latest kept row
    landed before C.  Rows are grouped into epochs (the first close after
    their landing) and reduced to their latest row per transaction and
    epoch; a running maximum over each transaction's timeline of epochs and
    queried closes then gives the version current at every close.  A
    transaction's timeline has at most two entries per month, however many
    rows it has, and rows meet the result by an equality join."""
    passing = raw_orders.where(passes_order_rules())
    # Ordered by landing first; identical copies of a row give the same maximum.
    version = F.struct(*ORDER, "transaction_date", "total_amount")
    version_type = passing.select(version.alias("_v")).schema["_v"].dataType
    epochs = passing.groupBy("transaction_id", next_close(F.col("landed_at")).alias("_at")).agg(
        F.max(version).alias("_latest")).select(
        "transaction_id", "_at", "_latest", F.lit(False).alias("_query"), F.lit(None).cast("date").alias("_month"))
    months = passing.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", F.trunc("transaction_date", "month").alias("_month")).distinct()
    closes = months.select(
        "transaction_id", month_close(F.col("_month")).alias("_at"), F.lit(None).cast(version_type).alias("_latest"),
        F.lit(True).alias("_query"), "_month")
    timeline = Window.partitionBy("transaction_id").orderBy("_at", "_query").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    as_of = (epochs.unionByName(closes)
             .withColumn("_as_of", F.max("_latest").over(timeline))
             .where("_query"))
    at_close = (as_of.where(F.trunc(F.col("_as_of.transaction_date"), "month") == F.col("_month"))
                .groupBy(F.col("_month").alias("month"))
                .agg(money_sum(F.col("_as_of.total_amount")).alias("_at_close")))
    month = F.trunc("transaction_date", "month")
    close = month_close(month)
    now = current.where(F.col("transaction_date").isNotNull()).groupBy(month.alias("month")).agg(
        money_sum("total_amount").alias("_now"),
        F.count_if(F.col("landed_at") >= close).alias("late_transactions"))
    zero = F.lit(0).cast("decimal(28,2)")
    both = at_close.join(now, "month", "full_outer")
    at_close_v = F.coalesce("_at_close", zero)
    now_v = F.coalesce("_now", zero)
    return both.select(
        "month", as_double(at_close_v).alias("revenue_at_close"), as_double(now_v).alias("revenue_now"),
        as_double(now_v - at_close_v).alias("restatement"),
        F.coalesce("late_transactions", F.lit(0)).cast("bigint").alias("late_transactions"))


def _first_and_later(keys: DataFrame, key: str, entity: str) -> DataFrame:
    """Per batch date: keys seen for the first time, and keys seen before."""
    first = keys.withColumn("_first", F.min("batch_date").over(Window.partitionBy(key)))
    return first.groupBy("batch_date").agg(
        F.count_if(F.col("batch_date") == F.col("_first")).alias("inserted"),
        F.count_if(F.col("batch_date") > F.col("_first")).alias("updated")).select(
        F.lit(entity).alias("entity"), "batch_date", "inserted", "updated")


def merge_counts(wh: Warehouse) -> DataFrame:
    """Replay the merges one landing day at a time, as one aggregation: a key
    is inserted by the first day on which a row of it survives cleaning and
    updated by every later day on which one does."""
    batch = F.to_date("landed_at").alias("batch_date")
    cust = clean_customers(wh.raw_customers(dedupe=False)).select("customer_id", batch).distinct()
    orders = clean_orders(wh.raw_orders(dedupe=False)).select("transaction_id", batch).distinct()
    products = clean_products(wh.raw_products())
    keyed = products.where(F.col("product_id").isNotNull()).select("product_id", batch).distinct()
    loose = products.where(F.col("product_id").isNull()).groupBy(batch).agg(
        F.count(F.lit(1)).alias("_loose"))
    prod = _first_and_later(keyed, "product_id", "product").join(loose, "batch_date", "full_outer").select(
        F.lit("product").alias("entity"), "batch_date",
        (F.coalesce("inserted", F.lit(0)) + F.coalesce("_loose", F.lit(0))).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"))
    return (_first_and_later(cust, "customer_id", "customer")
            .unionByName(prod)
            .unionByName(_first_and_later(orders, "transaction_id", "order")))
