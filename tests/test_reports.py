"""Report entry point, report properties and the physical plan of the product report."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period
from bazaarlens.plans import reports
from bazaarlens.sources.shop import read_shop_parquet
from bazaarlens.sources.snapshot import snapshot_shop_tables

PERIOD = Period.of("2023-01-01", "2023-12-31")


def test_dispatch_defaults_and_errors(small_shop):
    default = reports.report(small_shop, None, "2023-01-01", "2023-12-31")
    assert default.columns == ["product_name", "product_sku", "vendor_name", "quantity_sold"]
    assert rows_of_spark(default) == rows_of_spark(reports.report_basic_by_product(small_shop, PERIOD))
    with pytest.raises(ValueError):
        reports.report(small_shop, "by_month")
    with pytest.raises(ValueError):
        reports.report(small_shop, "by_order", "2023-13-01", "2023-12-31")
    empty = reports.report(small_shop, "by_vendor", "1990-01-01", "1990-01-31")
    assert empty.count() == 0 and empty.columns[:2] == ["vendor_id", "vendor_name"]
    month = reports.report(small_shop, "by_order", today=dt.date(2023, 5, 17))
    assert rows_of_spark(month) == rows_of_spark(reports.report_by_order(small_shop, Period.of("2023-05-01", "2023-05-17")))


def test_vendor_filter_equals_filtering_the_full_report(small_shop):
    full = reports.report_by_product(small_shop, PERIOD)
    for vendor in [2, 3]:
        one = reports.report_by_product(small_shop, PERIOD, vendor)
        assert rows_of_spark(one) == rows_of_spark(full.where(F.col("vendor_id") == vendor))
    vendors = reports.report_by_vendor(small_shop, PERIOD)
    assert rows_of_spark(reports.report_by_vendor(small_shop, PERIOD, 2)) == rows_of_spark(
        vendors.where(F.col("vendor_id") == 2))


def test_payout_split_and_rollup(small_shop):
    rows = reports.product_rows(small_shop, reports.period_parents(small_shop, PERIOD)).collect()
    for r in rows:
        if r.vendor_payout is not None:
            assert r.vendor_payout + r.store_payout == pytest.approx(float(r.resulting_total), abs=1e-6)
    basic = {(r.product_name, r.product_sku, r.vendor_name): r.quantity_sold
             for r in reports.report_basic_by_product(small_shop, PERIOD).collect()}
    full = reports.report_by_product(small_shop, PERIOD).collect()
    assert len(basic) <= len(full)
    for r in full:
        assert basic[(r.product_name, r.product_sku, r.vendor_name)] is not None or r.resulting_quantity is None
    by_vendor = {r.vendor_id: r for r in reports.report_by_vendor(small_shop, PERIOD).collect()}
    sums = {}
    for r in rows:
        sums[r.vendor_id] = sums.get(r.vendor_id, 0) + float(r.total_sold or 0)
    for vendor_id, total in sums.items():
        assert by_vendor[vendor_id].total_sold == pytest.approx(round(total, 2), abs=0.005)


def test_partitioning_does_not_change_results(spark, small_shop):
    shuffled = small_shop.with_tables(
        order_itemmeta=small_shop.order_itemmeta.repartition(7, F.rand(3)),
        posts=small_shop.posts.repartition(5),
        postmeta=small_shop.postmeta.repartition(3, F.rand(1)),
    )
    for build in (reports.report_by_product, reports.report_by_vendor, reports.report_by_order):
        assert rows_of_spark(build(shuffled, PERIOD)) == rows_of_spark(build(small_shop, PERIOD))


def test_product_report_plan_reads_item_attributes_once(small_shop):
    plan = reports.report_by_product(small_shop, PERIOD)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "order_itemmeta" in line]
    assert len(scans) == 1
    assert "PushedFilters" in scans[0] and "meta_key" in scans[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_snapshot_copies_every_row(spark, small_shop, tmp_path):
    result = dict(snapshot_shop_tables(small_shop, str(tmp_path)).collect())
    copy = read_shop_parquet(spark, str(tmp_path))
    for table, rows in result.items():
        assert rows == small_shop.table(table).count()
        assert copy.table(table).schema.simpleString() == small_shop.table(table).schema.simpleString()
        assert rows_of_spark(copy.table(table)) == rows_of_spark(small_shop.table(table))
    again = dict(snapshot_shop_tables(small_shop, str(tmp_path)).collect())
    assert again == result


def test_period_filters_attribute_rows_before_they_are_gathered(spark, small_shop):
    """With and without broadcasts, the semi-join with the period's items lies below the gathering."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    results = []
    for threshold in ("-1", "100m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            report = reports.report_by_product(small_shop, PERIOD)
            plan = report._jdf.queryExecution().optimizedPlan().toString().split("\n")
            gathers = next(i for i, line in enumerate(plan) if "collect_set" in line)
            assert any("LeftSemi, (order_item_id" in line for line in plan[gathers:])
            results.append(rows_of_spark(report))
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert results[0] == results[1]


def test_order_report_plan_reads_item_attributes_once(small_shop):
    plan = reports.report_by_order(small_shop, PERIOD)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "Scan parquet" in line and "order_itemmeta" in line]
    assert len(scans) == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "Python" not in plan
