"""Table sources: JDBC options, table prefix, the review files of the data checks."""

from __future__ import annotations

import os

import pytest
from compare import rows_of_spark, shuffled_rows
from pyspark.sql import functions as F
from small_shops import T, make_shop

from bazaarlens import jobs
from bazaarlens.functions.dates import Period
from bazaarlens.operators import dims, quality
from bazaarlens.session import work_folder
from bazaarlens.sources.shop import SCHEMAS, TABLES, jdbc_table_options, read_shop_parquet, with_declared_types
from bazaarlens.sources.snapshot import changed_entities, refresh_shop_tables, snapshot_shop_tables


def test_jdbc_options_split_by_id_ranges():
    # made-up connection details for the test
    opts = jdbc_table_options("jdbc:mysql://db.example.invalid/shop", "order_itemmeta", "wp_2_", "order_item_id",
                              1, 1000, 8, user="reader")
    assert opts["dbtable"] == "wp_2_woocommerce_order_itemmeta"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "order_item_id", "1", "1000", "8")
    assert opts["user"] == "reader" and "password" not in opts
    with pytest.raises(ValueError):
        jdbc_table_options("jdbc:x", "orders")
    with pytest.raises(ValueError):
        jdbc_table_options("jdbc:x", "posts", partition_column="ID")


def test_declared_types_drop_time_zones(spark):
    rows = spark.sql("select 1 as ID, 'ann' as user_login, 'a@b.invalid' as user_email, timestamp '2023-01-02 03:04:05' as user_registered, 'Ann' as display_name, 9 as more")
    typed = with_declared_types(rows, "users")
    assert typed.schema.simpleString() == spark.createDataFrame([], SCHEMAS["users"]).schema.simpleString()


def test_shared_folder_is_needed_on_a_cluster():
    assert work_folder("s3a://x/work/", "yarn", "w") == "s3a://x/work"
    assert work_folder(None, "local[4]", "/tmp/w") == "/tmp/w/_work"
    for master in ("yarn", "local-cluster[2,1,1024]", "spark://host:7077"):
        with pytest.raises(RuntimeError):
            work_folder(None, master, "/tmp/w")


def test_prefix_changes_the_capability_key(small_shop):
    assert small_shop.capabilities_key == "wp_capabilities"
    second = small_shop.with_prefix("wp_2_")
    assert second.capabilities_key == "wp_2_capabilities"
    assert rows_of_spark(dims.vendor_dim(small_shop.with_prefix("wp_"))) == rows_of_spark(dims.vendor_dim(small_shop))


def test_vendor_parameter_blank_means_all(small_shop):
    everyone = dims.vendor_dim(small_shop).count()
    assert dims.vendor_dim(small_shop, " ").count() == everyone == dims.vendor_dim(small_shop, 0).count()
    with pytest.raises(ValueError):
        dims.vendor_dim(small_shop, "two")


def test_quality_report_writes_rows_for_review(small_shop, tmp_path):
    period = Period.of("2023-01-01", "2023-12-31")
    summary = dict(quality.shop_data_quality_report(small_shop, period, str(tmp_path)).collect())
    assert set(summary) == {"eav_duplicate_keys", "unparsable_meta_values", "orphan_order_items",
                            "report_excluded_sales", "report_excluded_orders", "vendor_role_mismatch", "late_refunds"}
    for name in summary:
        assert os.path.isdir(tmp_path / name)
    assert summary["orphan_order_items"] == quality.orphan_order_items(small_shop).count()
    assert summary["late_refunds"] == quality.late_refunds(small_shop).count()


def test_refresh_brings_the_copy_up_to_date_and_lists_changes(spark, tmp_path):
    when = T("2023-03-01 10:00:00")
    post = lambda i, status: (i, 1, when, "shop_order", status, 0)
    before = make_shop(spark, posts=[post(1, "wc-processing"), post(2, "wc-completed"), post(3, "x")], itemmeta=[(7, "a", "1"), (7, "a", "1"), (8, "b", None)], users=[(1, "Ann")])
    now = make_shop(spark, posts=[post(1, "wc-completed"), post(2, "wc-completed"), post(4, "x")], itemmeta=[(7, "a", "1"), (8, "b", None), (None, "c", "2"), (8, "b", None)], users=[(1, "Ann")])
    lake = str(tmp_path / "lake")
    snapshot_shop_tables(before, lake)
    changes = refresh_shop_tables(now, lake)
    assert {tuple(r) for r in changes.collect()} == {
        ("posts", 1, 1, 1), ("posts", 3, 0, 1), ("posts", 4, 1, 0),
        ("order_itemmeta", 7, 0, 1), ("order_itemmeta", 8, 1, 0), ("order_itemmeta", None, 1, 0),
    }
    copy = read_shop_parquet(spark, lake)
    for table in TABLES:
        assert rows_of_spark(copy.table(table)) == rows_of_spark(now.table(table))
    assert refresh_shop_tables(now, lake).count() == 0


def test_unclean_numbers_are_kept_aside(spark, odd_dir, tmp_path):
    found = jobs.unparsable_meta_values(spark, odd_dir, str(tmp_path))
    kept = spark.read.parquet(*map(str, tmp_path.glob("unparsable-*")))
    assert found.count() == kept.count() > 0


def test_only_rows_near_a_change_are_shuffled(spark):
    before = spark.range(-1000, 1000).select(F.col("id").alias("post_id"), F.lit("a").alias("meta_key"), F.col("id").cast("string").alias("meta_value"))
    now = before.withColumn("meta_value", F.when(F.col("post_id").isin(-7, 500), "new").otherwise(F.col("meta_value")))
    changes = changed_entities(now, before)
    assert {tuple(r) for r in changes.collect()} == {(-7, 1, 1), (500, 1, 1)}
    assert 0 < shuffled_rows(changes) < 100


def test_repeated_keys_are_found_among_any_number_of_keys(spark):
    """Seventy keys, so some are rare; ids and values may be missing."""
    rows = [(i, f"key{k}", "v") for i in range(20) for k in range(i, 70)]
    repeated = [(3, "key3", "v"), (4, "key69", "w"), (4, "key69", None), (None, "a", "1"), (None, "a", "1"), (None, "b", None), (0, "key0", "v")]
    found = quality.eav_duplicate_keys(make_shop(spark, itemmeta=rows + repeated, usermeta=[(1, "a", None), (1, "a", None), (2, "a", "x")]))
    assert {tuple(r) for r in found.collect()} == {
        ("order_itemmeta", 3, "key3", 2, 1), ("order_itemmeta", 4, "key69", 3, 2), ("order_itemmeta", None, "a", 2, 1),
        ("order_itemmeta", 0, "key0", 2, 1), ("usermeta", 1, "a", 2, 0),
    }


def test_attributes_of_entities_without_repeated_keys_are_not_shuffled(spark):
    rows = [(i, key, str(i)) for i in range(300) for key in ("a", "b", "c")]
    found = quality.eav_duplicate_keys(make_shop(spark, itemmeta=[*rows, (5, "a", "5")]))
    assert found.count() == 1
    assert 0 < shuffled_rows(found) < 20
