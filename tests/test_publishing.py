"""Published marts: written again only after a merge, read by name, and answering the headline questions."""

import datetime as dt
import threading

from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.plans import landing_check, publish

from conftest import rows

LANDED = dt.datetime(2023, 5, 1)
HEADER = "customer_id,name,email,country,customer_type,registration_date,age,gender,total_purchases"
KEYS = '"product_id":1,"name":"Mug","category":"Home","brand":"B","price":5.0,"stock_quantity":3,"rating":4.0'


def land(spark, folder, orders):
    """Write the three landing tables; orders: (transaction, customer, amount)."""
    lines = [HEADER, "1,Ann,a@x,DE,Premium,2020-01-01,30,Female,3", "2,Bob,b@x,FR,Regular,2020-01-01,40,Male,4"]
    tables = {
        "customer_lines": ([("c.csv", LANDED, k, line) for k, line in enumerate(lines, start=1)], schemas.CUSTOMER_LINES),
        "product_files": ([("p.json", LANDED, f'[{{{KEYS},"is_active":true}}]')], schemas.PRODUCT_FILES),
        "order_rows": ([(f"o_{t}.parquet", LANDED, 1, c, "Cash", 1, 1, "Online", amount, dt.date(2023, 4, 30), t)
                        for t, c, amount in orders], schemas.ORDER_ROWS)}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_headline_answers_keep_ties(spark, workdir):
    land(spark, workdir + "/landing", [("T1", 1, 30.0), ("T2", 2, 30.0)])
    assert rows(publish.business_answers(spark, workdir + "/landing"), "topic", "answer", "value") == [
        ("age_group", "25-34", 30.0), ("age_group", "35-44", 30.0), ("best_product", "1", 60.0), ("category", "Home", 60.0),
        ("country", "DE", 30.0), ("country", "FR", 30.0), ("customer_status", "New", 2.0), ("month", "Apr", 60.0),
        ("payment_method", "Cash", 30.0), ("recent_product", "1", 30.0), ("segment", "Premium", 30.0),
        ("segment", "Regular", 30.0), ("worst_product", "1", 60.0)]


def test_landed_files_are_checked_for_their_fields(spark):
    lines = spark.createDataFrame([
        ("good.csv", LANDED, 1, HEADER.upper() + "\r"), ("good.csv", LANDED, 2, "x"), ("swapped.csv", LANDED, 1, "name,customer_id"),
        ("headless.csv", LANDED, 2, "x"), ("skipped.txt", LANDED, 1, "x")], schemas.CUSTOMER_LINES)
    whole = f'{{{KEYS},"is_active":true}}'
    files = spark.createDataFrame([(name, LANDED, content) for name, content in [
        ("good.json", f"[{whole},{whole}]"), ("good.json", f"[{whole},{whole}]"), ("empty.json", "[]"), ("broken.json", "[{"),
        ("partly.json", f'[{whole},{{{KEYS},"colour":1,"Name":2}}]'), ("number.json", "[7]")]], schemas.PRODUCT_FILES)
    fields = ",".join(sorted(f.name for f in schemas.PRODUCT_FIELDS))
    checked = landing_check.landing_contract_check(lines, files).where(F.col("landed_at") == F.lit(LANDED).cast("timestamp_ntz"))
    found = {r.file_name: (r.missing_fields, r.unexpected_fields, r.conforms) for r in checked.collect()}
    assert found.pop("swapped.csv") == (",".join(sorted(set(HEADER.split(",")) - {"name", "customer_id"})), "", False)
    assert found == {
        "good.csv": ("", "", True), "headless.csv": (",".join(sorted(HEADER.split(","))), "", False),
        "good.json": ("", "", True), "empty.json": ("", "", True), "broken.json": (None, None, False),
        "partly.json": ("is_active", "Name,colour", False), "number.json": (fields, "", False)}
    assert checked.count() == 8
