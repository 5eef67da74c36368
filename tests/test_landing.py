"""Copies of landed records, found without shuffling the landings that have none."""

from shopledger.sources.landing import distinct_records


def test_copies_count_once_and_other_landings_stay_in_place(spark):
    alone = [("a", 1, n, n) for n in (1, 2, 63, 64, 65, 128, -1, 0)] + [("a", 2, 1, 5), ("c", 1, None, 8)]
    twice = [("b", 1, 1, 6), ("b", 1, 1, 6), ("b", 1, 65, 7)]
    feed = spark.createDataFrame(alone + twice, "file_name string, landed_at int, file_row long, amount int").selectExpr(
        "file_name", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, landed_at) landed_at", "file_row", "amount")
    got = distinct_records(feed, "file_row")
    assert sorted(r.amount for r in got.collect()) == sorted([r[3] for r in alone] + [6, 7])
    joins = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_repeated_landings_are_dealt_before_copies_are_removed(spark):
    twice = [("b", 1, 1, "x"), ("b", 1, 1, "x"), ("b", 1, 2, "y")]
    feed = spark.createDataFrame(twice, "file_name string, day int, file_row long, method string").selectExpr(
        "file_name", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, day) landed_at", "file_row", "method")
    got = distinct_records(feed, "file_row")
    assert sorted(r.method for r in got.collect()) == ["x", "y"]
    plan = distinct_records(feed, "file_row")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_first(") < plan.index("Exchange hashpartitioning(file_name")
