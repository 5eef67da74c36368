"""Latest version per key, and an upsert that is safe to replay.

The latest-version pick is ``row_number() = 1`` per key over rows dealt by key
first.  Few keys have several versions within one scan task, so a sort there
would cost the memory of a whole scan task and drop next to nothing; dealt rows
are sorted once, in many small tasks, by a hash of the key before the key: text
keys that all begin alike are slow to compare.  Columns the consumer never
reads are pruned down to the Parquet scan.  The upsert picks in the same way
from old and new versions together.  Identical copies of a row give the same
winner, so callers need not remove copies first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.placement import alike_first


def latest_by_key(df: DataFrame, key: str, order_cols: list[str], keep_cols: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null ``key`` and value of ``within``: the row that sorts last by ``order_cols``.

    The result stays dealt by ``key``, so that windows and joins on it need no further shuffle."""
    newest_first = Window.partitionBy(F.xxhash64(key), key, *within).orderBy(*[F.col(c).desc() for c in order_cols])
    return (df.where(F.col(key).isNotNull()).repartition(key)
            .withColumn("_newest", F.row_number().over(newest_first))
            .where(F.col("_newest") == 1)
            .select(*keep_cols))


def upsert(target: DataFrame, changes: DataFrame, key: str, order_cols: list[str],
           merged_at: Column, null_keys_insert: bool = False) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``key``.

    A matched key takes the whole latest row, nulls included; a new key is
    inserted; nothing is deleted.  Versions are compared by ``order_cols`` so
    that applying batches out of landing order, or replaying one, gives the
    same table.  Rows written from ``changes`` get ``last_updated_timestamp =
    merged_at``.  With ``null_keys_insert`` every change row with a null key
    is appended as a row of its own (it never matches anything).

    The result carries two flags per row, ``_in_source`` (the key occurs in
    ``changes``) and ``_in_target`` (it existed before), from which
    :func:`merge_counts` derives inserted and updated keys.
    """
    cols = [c for c in target.columns if c not in ("_in_source", "_in_target")]
    old = target.select(*cols).withColumn("_side", F.lit(0))
    new = (changes.withColumn("last_updated_timestamp", merged_at.cast("timestamp_ntz"))
           .select(*cols).withColumn("_side", F.lit(1)))
    both = alike_first(old.unionByName(new))
    keyed = both.where(F.col(key).isNotNull())
    # All three columns look at the rows of a key in one order, so that rows are sorted once.
    newest_first = Window.partitionBy("_hash", key).orderBy(*[F.col(c).desc() for c in [*order_cols, "_side"]])
    versions = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = (keyed.repartition(key).withColumn("_hash", F.xxhash64(key))
              .select(*cols, F.row_number().over(newest_first).alias("_newest"),
                      F.max("_side").over(versions).alias("_last_side"), F.min("_side").over(versions).alias("_first_side"))
              .where(F.col("_newest") == 1)
              .select(*cols, (F.col("_last_side") == 1).alias("_in_source"), (F.col("_first_side") == 0).alias("_in_target")))
    if null_keys_insert:
        loose = (both.where(F.col(key).isNull())
                 .withColumn("_in_source", F.col("_side") == 1)
                 .withColumn("_in_target", F.col("_side") == 0)
                 .drop("_side"))
        merged = merged.unionByName(loose)
    return merged


def merge_counts(merged: DataFrame) -> list[Column]:
    """Aggregates giving (inserted, updated) for a result of :func:`upsert`."""
    inserted = F.count_if(F.col("_in_source") & ~F.col("_in_target")).alias("inserted")
    updated = F.count_if(F.col("_in_source") & F.col("_in_target")).alias("updated")
    return [inserted, updated]
