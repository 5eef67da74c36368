from pyspark.sql import functions as F

from shopledger.plans import sales
from shopledger.plans.warehouse import Warehouse

from conftest import sf


def test_approx_overview_within_bound(spark):
    facts = Warehouse(spark, sf("sf0.01")).orders().checkpoint(eager=True)
    exact = sales.sales_overview_by_day(facts).alias("e")
    approx = sales.approx_sales_overview(facts).alias("a")
    joined = exact.join(approx, exact["transaction_date"].eqNullSafe(approx["transaction_date"]))
    assert joined.count() == exact.count() == approx.count()
    for col in ("total_orders", "total_customers"):
        bound = F.greatest(F.lit(2.0), F.col(f"e.{col}") * 0.05)
        assert joined.where(F.abs(F.col(f"e.{col}") - F.col(f"a.{col}")) > bound).count() == 0
    for col in ("total_quantity", "total_revenue", "avg_order_value"):
        assert joined.where(~F.col(f"e.{col}").eqNullSafe(F.col(f"a.{col}"))).count() == 0
