"""The streamed vendor report: batch sizes, arrival order and restarts do not change the result."""

from __future__ import annotations

from compare import rows_of_spark
from pyspark.sql import functions as F

from bazaarlens import jobs
from bazaarlens.functions.dates import Period
from bazaarlens.plans.reports import report_by_vendor
from bazaarlens.sources.snapshot import snapshot_shop_tables
from bazaarlens.streaming.vendor_stream import vendor_sales_stream


def split_meta(spark, shop, folder, parts, reverse=False):
    """Write the attribute table as ``parts`` files in ``folder`` (arrival order by file name)."""
    meta = shop.order_itemmeta.withColumn("part", F.abs(F.xxhash64("order_item_id", "meta_key")) % parts)
    names = []
    for i in range(parts):
        idx = parts - 1 - i if reverse else i
        path = f"{folder}/batch-{i:03d}"
        meta.where(F.col("part") == idx).drop("part").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def move_in(spark, src, dst_folder):
    """Make one prepared batch arrive in the stream folder."""
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst_folder)


def test_stream_equals_batch_report_with_restart(spark, small_shop, tmp_path):
    expected = rows_of_spark(report_by_vendor(small_shop, Period()))
    prepared = split_meta(spark, small_shop, str(tmp_path / "prepared"), 4, reverse=True)
    incoming = str(tmp_path / "incoming")
    state = str(tmp_path / "state")
    for path in prepared[:2]:
        move_in(spark, path, incoming)
    vendor_sales_stream(small_shop, incoming, state, max_files_per_trigger=1)
    # stop, more rows arrive, start again from the saved progress
    for path in prepared[2:]:
        move_in(spark, path, incoming)
    result = vendor_sales_stream(small_shop, incoming, state, max_files_per_trigger=1)
    assert rows_of_spark(result) == expected
    landed = spark.read.parquet(str(tmp_path / "state" / "landed"))
    source_rows = small_shop.order_itemmeta.where(
        F.col("meta_key").isin("_product_id", "_qty", "_line_total", "_vendor_commission")).count()
    assert landed.count() == source_rows


def test_stream_one_batch_equals_many(spark, small_shop, tmp_path):
    incoming = str(tmp_path / "incoming")
    for path in split_meta(spark, small_shop, str(tmp_path / "prepared"), 3):
        move_in(spark, path, incoming)
    one = vendor_sales_stream(small_shop, incoming, str(tmp_path / "one"))
    many = vendor_sales_stream(small_shop, incoming, str(tmp_path / "many"), max_files_per_trigger=1)
    assert rows_of_spark(one) == rows_of_spark(many)


def test_report_is_published_after_each_batch(spark, small_shop, tmp_path):
    incoming, state = str(tmp_path / "incoming"), tmp_path / "state"
    for path in split_meta(spark, small_shop, str(tmp_path / "prepared"), 2):
        move_in(spark, path, incoming)
    result = vendor_sales_stream(small_shop, incoming, str(state), max_files_per_trigger=1)
    versions = [rows_of_spark(spark.read.parquet(str(v))) for v in sorted((state / "result").glob("version=*"))]
    assert len(versions) == 3 and versions[0] != versions[1] == versions[2] == rows_of_spark(result)
    # Each version is the report over the rows that had arrived by then.
    first = spark.read.parquet(str(state / "landed" / "batch_id=0"))
    assert versions[0] == rows_of_spark(report_by_vendor(small_shop.with_tables(order_itemmeta=first), Period()))


def test_stream_without_line_rows_publishes_an_empty_report(spark, small_shop, tmp_path):
    incoming = str(tmp_path / "incoming")
    shipping_only = small_shop.order_itemmeta.where(F.col("meta_key") == "method_id")
    shipping_only.coalesce(1).write.parquet(incoming)
    result = vendor_sales_stream(small_shop, incoming, str(tmp_path / "state"))
    assert result.count() == 0
    assert result.columns[:2] == ["vendor_id", "vendor_name"]


def test_stream_follows_changes_of_orders(spark, small_shop, tmp_path):
    """Orders complete, reopen and change month between runs, with and without new files."""
    prepared = split_meta(spark, small_shop, str(tmp_path / "prepared"), 2)
    incoming, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    is_order = F.col("post_type") == "shop_order"
    status = lambda when, to: F.when(is_order & when, F.lit(to)).otherwise(F.col("post_status"))
    odd = F.col("ID") % 2 == 1
    posts = small_shop.posts
    moved = posts.withColumn("post_date", F.when(is_order & odd, F.col("post_date") + F.expr("interval 40 days")).otherwise(F.col("post_date")))
    for k, now in enumerate([posts.withColumn("post_status", status(odd, "wc-pending")), posts, moved.withColumn("post_status", status(~odd, "wc-on-hold"))]):
        if k < 2:
            move_in(spark, prepared[k], incoming)
        shop = small_shop.with_tables(posts=now)
        arrived = shop.with_tables(order_itemmeta=spark.read.parquet(incoming))
        assert rows_of_spark(vendor_sales_stream(shop, incoming, state)) == rows_of_spark(report_by_vendor(arrived, Period()))


def test_stream_job_reads_a_snapshot_folder(spark, small_shop, small_dir, tmp_path):
    snapshot_shop_tables(small_shop, str(tmp_path / "lake"))
    expected = rows_of_spark(report_by_vendor(small_shop, Period()))
    assert rows_of_spark(jobs.vendor_sales_stream(spark, str(tmp_path / "lake"), str(tmp_path / "a"))) == expected
    assert rows_of_spark(jobs.vendor_sales_stream(spark, small_dir, str(tmp_path / "b"))) == expected
