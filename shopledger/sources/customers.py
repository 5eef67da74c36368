"""Customer CSV lines: positional binding, null tokens, conversions, rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.functions.parsing import null_token, parse_date, parse_whole_number
from shopledger.sources.landing import select_files

FIELD_COUNT = len(schemas.CUSTOMER_FIELDS)
_WHOLE_NUMBER_FIELDS = {"customer_id", "age", "total_purchases"}
_DATE_FIELDS = {"registration_date"}


def _typed(texts: Column) -> Column:
    """The typed fields of one line, and why it is rejected, from the texts between its commas."""
    typed, converts = [], F.lit(True)
    for i, field in enumerate(schemas.CUSTOMER_FIELDS):
        raw = F.get(texts, F.lit(i))
        if field.name in _WHOLE_NUMBER_FIELDS:
            value = parse_whole_number(raw)
        elif field.name in _DATE_FIELDS:
            value = parse_date(raw)
        else:
            value = raw
        typed.append(value.cast(field.dataType).alias(field.name))
        if field.name in _WHOLE_NUMBER_FIELDS | _DATE_FIELDS:
            converts = converts & (raw.isNull() | value.isNotNull())
    reason = (F.when(F.size(texts) != FIELD_COUNT, F.lit("field_count"))
              .when(~converts, F.lit("conversion")))
    return F.struct(*typed, reason.alias("reason"))


def parse_customer_lines(lines: DataFrame, dedupe: bool = True, first_line: int = 2) -> DataFrame:
    """Parse the data lines of selected customer files.

    Returns one row per data line (line 1 of every file is its header) with
    the landing columns, the nine typed fields, ``record_no`` (line number
    minus one) and ``reason``: null for an accepted line, ``field_count`` for
    a line without exactly nine fields, ``conversion`` for a field that does
    not convert.  The line loses one trailing carriage return and is split at
    every comma; quotes are ordinary text.  With ``first_line=1`` the header is
    parsed as well, so that files without data lines show up.
    """
    df = select_files(lines, "customer").where(F.col("line_no") >= first_line)
    if dedupe:
        df = df.dropDuplicates(["file_name", "landed_at", "line_no"])
    texts = F.transform(F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1), null_token)
    # Generated from a list of one, so that a filter on the outcome does not parse the line again.
    return df.select("file_name", "landed_at", "line_no", "line", (F.col("line_no") - 1).alias("record_no"),
                     F.inline(F.transform(F.array(texts), _typed)))


def customer_rows(parsed: DataFrame, loaded_at=None) -> DataFrame:
    """Accepted lines as raw customer rows with lineage (plus ``landed_at``)."""
    ts = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    return parsed.where(F.col("reason").isNull()).select(
        *[f.name for f in schemas.CUSTOMER_FIELDS],
        F.col("file_name").alias("source_file_name"),
        F.col("record_no").alias("source_file_row_number"),
        ts.alias("ingestion_timestamp"),
        "landed_at")


def customer_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("customer").alias("entity"), "file_name", "landed_at", "record_no", "reason",
        F.col("line").alias("raw"))
