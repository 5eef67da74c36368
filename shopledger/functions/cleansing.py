"""Cleansing rules applied when raw rows are merged into current-state tables.

Each rule is a ``Column -> Column`` function, so the same code serves batch
and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer type vocabulary: spellings (after trim and upper-casing) -> label.
CUSTOMER_TYPES = {
    "Regular": ["REGULAR", "REG", "R"],
    "Premium": ["PREMIUM", "PREM", "P"],
}
# Gender vocabulary: spellings (after trim and upper-casing) -> label.
GENDERS = {
    "Male": ["M", "MALE"],
    "Female": ["F", "FEMALE"],
}


def map_vocabulary(c: Column, vocabulary: dict[str, list[str]], default: str) -> Column:
    """Map a free-text code to a label after trimming spaces and upper-casing.

    Anything not in the vocabulary, null included, becomes ``default``.
    """
    key = F.upper(F.trim(c))
    out = None
    for label, spellings in vocabulary.items():
        cond = key.isin(spellings)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def normalize_customer_type(c: Column) -> Column:
    return map_vocabulary(c, CUSTOMER_TYPES, "Unknown")


def normalize_gender(c: Column) -> Column:
    return map_vocabulary(c, GENDERS, "Other")


def in_range_or_null(c: Column, lo, hi) -> Column:
    """Keep values within [lo, hi]; anything else, null included, becomes null."""
    return F.when(c.between(lo, hi), c)


def valid_age(c: Column, lo: int = 18, hi: int = 120) -> Column:
    return in_range_or_null(c, lo, hi)


def floor_total_purchases(c: Column) -> Column:
    return F.when(c >= 0, c).otherwise(F.lit(0).cast("bigint"))


def floor_stock(c: Column) -> Column:
    return F.when(c >= 0, c).otherwise(F.lit(0).cast("bigint"))


def floor_price(c: Column) -> Column:
    """Negative becomes 0; a null price stays null."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def valid_rating(c: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Out of range or null becomes 0; this is not a clamp (5.1 becomes 0)."""
    return F.when(c.between(lo, hi), c).otherwise(F.lit(0.0))
