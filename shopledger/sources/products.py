"""Product JSON files: one row per array element, typed by exact field name.

A file is cut into the texts of its elements first.  Each element is then
parsed by itself, so a bad one is rejected alone and no limit on the size of
one JSON value applies to a whole file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.functions.parsing import (json_converted, json_to_boolean, json_to_double,
                                          json_to_long, json_to_string, json_type)
from shopledger.sources.landing import select_files

_CONVERTERS = {
    "product_id": json_to_long,
    "name": json_to_string,
    "category": json_to_string,
    "brand": json_to_string,
    "price": json_to_double,
    "stock_quantity": json_to_long,
    "rating": json_to_double,
    "is_active": json_to_boolean,
}

# Spark's JSON functions take some spellings that JSON does not have.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An object read after a file's own content, to see that the content ended where the file does.
_END = "end of content"


def json_objects(content: Column) -> Column:
    """The objects of a JSON array, or the one value that is not an array, each as
    a map from key to variant; null if the content is not one valid JSON value.

    An element that is not an object is null.  An array of objects is read in one
    pass; only a file with other elements is read once more, value by value."""
    is_array = content.rlike(r"^[ \t\r\n]*\[")
    array = F.when(is_array, content).otherwise(F.concat(F.lit("["), content, F.lit("]")))
    # Spark stops reading after the first value: what follows it would go unnoticed, or close an outer array early.
    closed = F.concat(F.lit("["), array, F.lit(f',[{{"end":"{_END}"}}]]'))

    def elements(kind: str, as_map: Callable[[Column], Column]) -> Column:
        parsed = F.from_json(closed, f"array<array<{kind}>>", _STRICT)
        last = as_map(F.get(F.get(parsed, 1), 0))["end"]
        complete = (F.size(parsed) == 2) & (last.try_cast("string") == _END) & (is_array | (F.size(F.get(parsed, 0)) == 1))
        return F.when(complete, F.transform(F.get(parsed, 0), as_map))

    return F.coalesce(elements("map<string,variant>", lambda e: e),
                      elements("variant", lambda e: F.when(json_type(e).startswith("OBJECT"), e.cast("map<string,variant>"))))


def _selected(files: DataFrame, dedupe: bool) -> DataFrame:
    """``_elements`` per selected product file, null if the file is not valid JSON."""
    df = select_files(files, "product")
    if dedupe:
        df = df.dropDuplicates(["file_name", "landed_at"])
    return df.select("file_name", "landed_at", json_objects(F.col("content")).alias("_elements"))


def product_outcomes(files: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per array element of the selected product files, and one for each file without any.

    Columns are the landing's, ``bad_json``, ``record_no`` (1-based position, null
    for a file without elements), the eight typed fields and ``reason`` (null, or
    ``conversion`` for an element that is not an object or holds a value that
    does not convert)."""
    exploded = _selected(files, dedupe).select(
        "file_name", "landed_at", F.col("_elements").isNull().alias("bad_json"),
        F.posexplode_outer("_elements").alias("_pos", "_object"))
    # An object that has a key twice has no definite value.
    keys = F.map_keys("_object")
    exploded = exploded.withColumn("_e", F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.col("_object")))
    typed, ok = [], F.col("_e").isNotNull()
    for field in schemas.PRODUCT_FIELDS:
        v = F.col("_e")[field.name]
        value = _CONVERTERS[field.name](v)
        typed.append(value.cast(field.dataType).alias(field.name))
        ok = ok & json_converted(v, value)
    return exploded.select(
        "file_name", "landed_at", "bad_json", (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *typed, F.when(F.col("_pos").isNotNull() & ~ok, F.lit("conversion")).alias("reason"))


def parse_product_files(files: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(elements, files)`` of the selected product files.

    ``elements`` has the rows of :func:`product_outcomes` that are elements;
    ``files`` has one row per landing with ``bad_json`` and ``n_elements``."""
    elements = product_outcomes(files, dedupe).where(F.col("record_no").isNotNull()).drop("bad_json")
    summary = _selected(files, dedupe).select(
        "file_name", "landed_at", F.col("_elements").isNull().alias("bad_json"),
        F.coalesce(F.array_size("_elements"), F.lit(0)).cast("bigint").alias("n_elements"))
    return elements, summary


def product_rows(elements: DataFrame, loaded_at=None) -> DataFrame:
    """Accepted elements as raw product rows with lineage (plus ``landed_at``)."""
    ts = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    return elements.where(F.col("reason").isNull()).select(
        *[f.name for f in schemas.PRODUCT_FIELDS],
        F.col("file_name").alias("source_file_name"),
        F.col("record_no").alias("source_file_row_number"),
        ts.alias("ingestion_timestamp"),
        "landed_at")


def product_rejects(elements: DataFrame, file_summary: DataFrame) -> DataFrame:
    bad_elements = elements.where(F.col("reason").isNotNull()).select(
        F.lit("product").alias("entity"), "file_name", "landed_at", "record_no", "reason",
        F.lit(None).cast("string").alias("raw"))
    bad_files = file_summary.where("bad_json").select(
        F.lit("product").alias("entity"), "file_name", "landed_at",
        F.lit(None).cast("bigint").alias("record_no"), F.lit("bad_json").alias("reason"),
        F.lit(None).cast("string").alias("raw"))
    return bad_elements.unionByName(bad_files)
