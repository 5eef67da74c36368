"""Field parsers used by the loaders.

Every parser returns null when the text does not convert, so a loader can
tell a rejected value (input present, result null) from a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that a CSV field uses for null.  ``Null`` and other spellings stay text.
NULL_TOKENS = ["NULL", "null", ""]

_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+\.[0-9]*|\.[0-9]+)\z"
_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

# Spellings accepted for a boolean given as JSON text, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def null_token(c: Column) -> Column:
    """The field, or null when it is one of the null tokens."""
    return F.when(~c.isin(NULL_TOKENS), c)


def parse_whole_number(s: Column) -> Column:
    """Text to bigint: an optional minus sign and digits, or a decimal number
    rounded half away from zero.  Rounding looks only at the first decimal
    digit, so it is exact for any number of decimals."""
    int_digits = F.regexp_extract(s, r"^-?([0-9]*)", 1)
    first_decimal = F.regexp_extract(s, r"\.([0-9])", 1)
    digits = F.when(int_digits == "", F.lit("0")).otherwise(int_digits)
    # The sign goes into the cast, as the smallest bigint has no positive counterpart.
    whole = F.when(s.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits).try_cast("bigint")
    away = F.when(s.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    value = F.try_add(whole, F.when(first_decimal >= "5", away).otherwise(F.lit(0)))
    return F.when(s.rlike(_WHOLE) | s.rlike(_DECIMAL), value)


def parse_date(s: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` or ``MM/DD/YYYY``; else null."""
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
            .when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(s, "MM/dd/yyyy")))


def json_type(v: Column) -> Column:
    """Type name of a JSON value held as a variant: BIGINT, DECIMAL(p,s),
    DOUBLE, STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>;
    null when the field is missing."""
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")


def _is_absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def json_text(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def json_to_long(v: Column) -> Column:
    """Integer, or a number or numeric string rounded half away from zero."""
    t, text = json_type(v), json_text(v)
    numeric = _is_number(t) | ((t == "STRING") & text.rlike(_NUMBER))
    return F.when(numeric, F.round(text.try_cast("decimal(38,18)"), 0).try_cast("bigint"))


def json_to_double(v: Column) -> Column:
    """Number or numeric string as a double."""
    t, text = json_type(v), json_text(v)
    numeric = _is_number(t) | ((t == "STRING") & text.rlike(_NUMBER))
    return F.when(numeric, text.try_cast("double"))


def json_to_boolean(v: Column) -> Column:
    """JSON true/false, or one of the accepted words in any case."""
    t, text = json_type(v), json_text(v)
    word = F.lower(text)
    return (F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
            .when((t == "STRING") & word.isin(TRUE_WORDS), F.lit(True))
            .when((t == "STRING") & word.isin(FALSE_WORDS), F.lit(False)))


def json_to_string(v: Column) -> Column:
    """A JSON string, unchanged."""
    t = json_type(v)
    return F.when(t == "STRING", json_text(v))


def json_converted(v: Column, converted: Column) -> Column:
    """True when the field is missing or null, or its value converted."""
    return _is_absent(json_type(v)) | converted.isNotNull()
