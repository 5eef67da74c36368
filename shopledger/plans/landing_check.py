"""Check landed customer and product files for the expected fields before they load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.sources.landing import LANDING_KEY, select_files
from shopledger.sources.products import json_objects


def _names(fields) -> Column:
    return F.array(*[F.lit(field.name) for field in fields])


def _listed(names: Column) -> Column:
    return F.array_join(F.array_sort(names), ",")


def check_customer_headers(lines: DataFrame) -> DataFrame:
    """A customer file conforms if its header names exactly the expected fields in order."""
    header = F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line"))), F.lit(""))
    found = select_files(lines, "customer").groupBy(*LANDING_KEY).agg(header.alias("_header")).select(
        *LANDING_KEY, F.split(F.lower(F.regexp_replace("_header", r"\r\z", "")), ",", -1).alias("_found"))
    expected = _names(schemas.CUSTOMER_FIELDS)
    return found.select(
        F.lit("customer").alias("entity"), *LANDING_KEY,
        _listed(F.array_except(expected, "_found")).alias("missing_fields"),
        _listed(F.array_except("_found", expected)).alias("unexpected_fields"),
        (F.col("_found") == expected).alias("conforms"))


def check_product_keys(files: DataFrame) -> DataFrame:
    """A product file conforms if every element has exactly the expected keys, in any order."""
    elements = select_files(files, "product").dropDuplicates(LANDING_KEY).select(
        *LANDING_KEY, json_objects(F.col("content")).alias("_elements"))
    keys = elements.select(*LANDING_KEY, F.transform(
        "_elements", lambda e: F.coalesce(F.map_keys(e), F.array().cast("array<string>"))).alias("_keys"))
    expected = _names(schemas.PRODUCT_FIELDS)
    lacking = F.filter(expected, lambda name: F.exists("_keys", lambda k: ~F.array_contains(k, name)))
    listed = keys.select(*LANDING_KEY, F.when(F.col("_keys").isNotNull(), _listed(lacking)).alias("missing_fields"),
                         _listed(F.array_except(F.flatten("_keys"), expected)).alias("unexpected_fields"))
    nothing = (F.col("missing_fields") == "") & (F.col("unexpected_fields") == "")
    return listed.select(F.lit("product").alias("entity"), "*", F.coalesce(nothing, F.lit(False)).alias("conforms"))


def landing_contract_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landed customer or product file: missing and unexpected fields, and whether it conforms.

    Both lists are null for a product file that is not valid JSON."""
    return check_customer_headers(lines).unionByName(check_product_keys(files))
