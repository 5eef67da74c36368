"""Property tests against plain-Python brute force on small generated feeds."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.functions.parsing import parse_whole_number
from shopledger.plans.audit import revenue_reconciliation
from shopledger.plans.warehouse import current_orders
from shopledger.sources.orders import order_rows

BASE = dt.datetime(2022, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

row = st.tuples(
    st.sampled_from(["Order/a.parquet", "Order/b.parquet", "Order/a.parquet.tmp"]),
    st.integers(0, 3),                                    # landing hour
    st.integers(1, 4),                                    # file row
    st.sampled_from(["T1", "T2", "t1", "T1 ", None]),     # transaction id, case and spaces matter
    st.sampled_from([None, -5.0, 0.0, 1.25, 7.5, 100.01]),
    st.sampled_from([None, dt.date(2021, 5, 1), dt.date(2022, 2, 3)]),
)


def _frame(spark, rows):
    data = [(f, BASE + dt.timedelta(hours=h), r, 1, "Cash", 2, 1, "Online", amt, d, t)
            for f, h, r, t, amt, d in rows]
    return spark.createDataFrame(data, schemas.ORDER_ROWS)


def _loaded(rows):
    """Rows the loader keeps: selected names, copies of (file, landing, row) once."""
    seen = {}
    for f, h, r, t, amt, d in rows:
        if f.endswith(".parquet"):
            seen.setdefault((f, h, r), (f, h, r, t, amt, d))
    return list(seen.values())


@SETTINGS
@given(st.lists(row, max_size=14))
def test_current_orders_match_brute_force(spark, rows):
    # Copies share (file, landing, row), so identical keys must carry identical values.
    rows = [(f, h, r, t, amt, d) for (f, h, r, t, amt, d) in rows]
    canon = {}
    rows = [canon.setdefault((f, h, r), (f, h, r, t, amt, d)) for f, h, r, t, amt, d in rows]
    expected = {}
    for f, h, r, t, amt, d in sorted(_loaded(rows), key=lambda x: (x[1], x[0], x[2])):
        if t is not None and amt is not None and amt > 0:
            expected[t] = (amt, d)
    got = current_orders(order_rows(_frame(spark, rows), dedupe=False)).collect()
    assert {g["transaction_id"]: (g["total_amount"], g["transaction_date"]) for g in got} == expected
    assert len(got) == len(expected)


@SETTINGS
@given(st.lists(row, max_size=14))
def test_reconciliation_law(spark, rows):
    canon = {}
    rows = [canon.setdefault((f, h, r), (f, h, r, t, amt, d)) for f, h, r, t, amt, d in rows]
    out = revenue_reconciliation(order_rows(_frame(spark, rows))).collect()
    assert sum(o["raw_rows"] for o in out) == len(_loaded(rows))
    for o in out:
        assert o["raw_rows"] == o["dropped_rows"] + o["superseded_rows"] + o["current_rows"]


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
    st.sampled_from(["forty", "C-12", "", "1e3", "+5", " 7", "3.", ".5"])), min_size=1, max_size=20))
def test_whole_number_parser_matches_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("s"))).collect()]

    def expect(t):
        import re
        if not re.fullmatch(r"-?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)", t):
            return None
        return int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert got == [expect(t) for t in texts]
