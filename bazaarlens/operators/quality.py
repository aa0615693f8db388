"""Checks run before reporting: where the shop's data makes reports drop or multiply rows.

Each check is a DataFrame of offending rows; ``shop_data_quality_report``
writes every check's rows for review and returns one count per check.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period
from bazaarlens.functions.numbers import is_clean_number, money_text, num, round2
from bazaarlens.operators.dims import vendor_dim, vendor_role_mismatch
from bazaarlens.operators.lines import (
    COMMISSION,
    LINE_KEYS,
    LINE_TOTAL,
    QTY,
    completed_orders,
    sale_lines_distinct,
)
from bazaarlens.session import stored
from bazaarlens.sources.shop import COMPLETED, ORDER, PRODUCT, REFUND, Shop

NUMBER_KEYS = (QTY, LINE_TOTAL, COMMISSION)
ORDER_TOTAL = "_order_total"
PAYMENT_TITLE = "_payment_method_title"

# Up to so many ids (some 100 MB in memory) are sent to every task rather than joined by a shuffle.
BROADCAST_IDS = 4_000_000


def meta_number_parse(shop: Shop) -> DataFrame:
    """Number-valued item attributes with the number the reports read from their text."""
    return shop.order_itemmeta.where(F.col("meta_key").isin(list(NUMBER_KEYS))).select(
        "order_item_id", "meta_key", "meta_value", num("meta_value").alias("number")
    )


def money_text_format(shop: Shop) -> DataFrame:
    """Stored order totals as the reports' dollar text."""
    orders = shop.posts.where(F.col("post_type") == ORDER).select(F.col("ID").alias("post_id"))
    totals = shop.postmeta.where(F.col("meta_key") == ORDER_TOTAL).join(orders, "post_id", "left_semi")
    amount = round2(num("meta_value"))
    return totals.select("post_id", "meta_value", amount.alias("amount"), money_text(amount).alias("text"))


def may_repeat_keys(meta: DataFrame, entity: str) -> DataFrame:
    """Ids of the entities that may store a key more than once (column ``suspect``; 0 also stands for NULL).

    An entity is cleared if it has no more rows than different keys.  The most frequent
    keys have a bit each, so one number per entity tells which it holds; all rarer keys
    share a bit, which can only add suspects.
    """
    counted = meta.where(F.col("meta_key").isNotNull()).groupBy("meta_key").count()
    frequent = [r.meta_key for r in counted.orderBy(F.desc("count"), "meta_key").limit(63).collect()]
    place = F.coalesce(F.array_position(F.array(*map(F.lit, frequent)).cast("array<string>"), F.col("meta_key")), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
    held = meta.groupBy(entity).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("keys"))
    suspects = stored(held.where(F.col("rows") > F.bit_count("keys")).select(F.coalesce(entity, F.lit(0)).alias("suspect")), "may-repeat")
    return F.broadcast(suspects) if suspects.count() <= BROADCAST_IDS else suspects


def eav_duplicate_keys(shop: Shop) -> DataFrame:
    """(table, entity, key) stored more than once, with row and distinct-value counts."""

    def dupes(df: DataFrame, table: str, entity: str) -> DataFrame:
        suspects = may_repeat_keys(df, entity)
        df = df.join(suspects, F.coalesce(entity, F.lit(0)) == F.col("suspect"), "left_semi")
        # Count each stored value first (copies collapse map-side), then per key.
        per_value = df.groupBy(entity, "meta_key", "meta_value").agg(F.count(F.lit(1)).alias("copies"))
        return (
            per_value.groupBy(entity, "meta_key")
            .agg(F.sum("copies").alias("rows"), F.count("meta_value").alias("distinct_values"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col(entity).alias("entity_id"), "meta_key", "rows",
                    "distinct_values")
        )

    tables = [("order_itemmeta", "order_item_id"), ("postmeta", "post_id"), ("usermeta", "user_id")]
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:  # the searches for suspects run side by side
        found = list(pool.map(lambda t: dupes(shop.table(t[0]), *t), tables))
    return reduce(DataFrame.unionByName, found)


def unparsable_meta_values(shop: Shop) -> DataFrame:
    """Number-valued attribute rows whose text is not a clean number, with the value used."""
    value = F.col("meta_value")
    unclean = value.isNotNull() & ~is_clean_number(value)
    items = shop.order_itemmeta.where(F.col("meta_key").isin(list(LINE_KEYS)) & unclean).select(
        F.lit("order_itemmeta").alias("table_name"), F.col("order_item_id").alias("entity_id"), "meta_key",
        "meta_value", num("meta_value").alias("parsed"),
    )
    posts = shop.postmeta.where((F.col("meta_key") == ORDER_TOTAL) & unclean).select(
        F.lit("postmeta").alias("table_name"), F.col("post_id").alias("entity_id"), "meta_key", "meta_value",
        num("meta_value").alias("parsed"),
    )
    return items.unionByName(posts)


def orphan_order_items(shop: Shop) -> DataFrame:
    """Order items whose order post no longer exists, with their attribute row count."""
    posts = shop.posts.select(F.col("ID").alias("order_id"))
    orphans = shop.order_items.join(posts, "order_id", "left_anti").select(
        "order_item_id", "order_id", "order_item_type"
    )
    # Counting before the join lets partial aggregation absorb repeated rows map-side.
    counts = shop.order_itemmeta.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("meta_rows"))
    return orphans.join(counts, "order_item_id", "left").select(
        "order_item_id", "order_id", "order_item_type", F.coalesce("meta_rows", F.lit(0)).alias("meta_rows")
    )


def report_excluded_sales(shop: Shop, period: Period) -> DataFrame:
    """Sale lines of the period the product report drops: product gone, or owner not a vendor."""
    # Lines are summed per product first (a best-selling product collapses
    # map-side), then the per-product rows meet the product and vendor tables.
    per_product = sale_lines_distinct(shop, period).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(num("total")).cast("decimal(38,6)").alias("total")
    )
    products = shop.posts.where(F.col("post_type") == PRODUCT).select(
        F.col("ID").alias("product_key"), F.col("post_author").alias("owner")
    )
    vendors = vendor_dim(shop).select(F.col("vendor_id").alias("owner")).distinct().withColumn("is_vendor", F.lit(True))
    reason = F.when(F.col("product_key").isNull(), F.lit("no_product")).when(
        F.col("is_vendor").isNull(), F.lit("not_vendor")
    )
    return (
        per_product.join(products, F.col("product_id").try_cast("bigint") == F.col("product_key"), "left")
        .join(vendors, "owner", "left")
        .select("product_id", reason.alias("reason"), "lines", "total")
        .where(F.col("reason").isNotNull())
    )


def report_excluded_orders(shop: Shop, period: Period) -> DataFrame:
    """Completed orders of the period missing from the order report: no payment method title."""
    orders = completed_orders(shop, period)
    meta = shop.postmeta.select("post_id", "meta_key")
    titled = meta.where(F.col("meta_key") == PAYMENT_TITLE).select("post_id").distinct()
    totals = meta.where(F.col("meta_key") == ORDER_TOTAL).select("post_id").distinct().withColumn(
        "has_order_total", F.lit(True)
    )
    return (
        orders.join(titled, "post_id", "left_anti")
        .join(totals, "post_id", "left")
        .select("post_id", "post_date", F.coalesce("has_order_total", F.lit(False)).alias("has_order_total"))
    )


def late_refunds(shop: Shop) -> DataFrame:
    """Refunds dated in a later month than their completed order."""
    refunds = shop.posts.where(F.col("post_type") == REFUND).select(
        F.col("ID").alias("refund_id"), F.col("post_parent").alias("parent_id"), F.col("post_date").alias("refund_date")
    )
    orders = shop.posts.where((F.col("post_type") == ORDER) & (F.col("post_status") == COMPLETED)).select(
        F.col("ID").alias("parent_id"), F.col("post_date").alias("order_date")
    )

    def month_no(c: str):
        return F.year(c) * 12 + F.month(c)

    late = (month_no("refund_date") - month_no("order_date")).cast("int")
    return (
        refunds.join(orders, "parent_id")
        .where(F.col("refund_date").isNotNull() & F.col("order_date").isNotNull())
        .select("refund_id", "parent_id", "order_date", "refund_date", late.alias("months_late"))
        .where(F.col("months_late") >= 1)
    )


def quality_checks(shop: Shop, period: Period) -> dict[str, tuple[Callable[[], DataFrame], str | None]]:
    """For every check a function giving its offending rows, and the column summed for its count (None: rows)."""
    return {
        "eav_duplicate_keys": (lambda: eav_duplicate_keys(shop), None),
        "unparsable_meta_values": (lambda: unparsable_meta_values(shop), None),
        "orphan_order_items": (lambda: orphan_order_items(shop), None),
        "report_excluded_sales": (lambda: report_excluded_sales(shop, period), "lines"),
        "report_excluded_orders": (lambda: report_excluded_orders(shop, period), None),
        "vendor_role_mismatch": (lambda: vendor_role_mismatch(shop), None),
        "late_refunds": (lambda: late_refunds(shop), None),
    }


def _keep_for_review(check: Callable[[], DataFrame], summed: str | None, path: str) -> int:
    rows = check()
    rows.write.mode("overwrite").parquet(path)
    written = rows.sparkSession.read.parquet(path)
    value = written.agg(F.sum(summed)).first()[0] if summed else written.count()
    return int(value or 0)


def shop_data_quality_report(shop: Shop, period: Period, review_dir: str) -> DataFrame:
    """Write each check's offending rows under ``review_dir/<check>`` and count them.

    The checks are independent Spark jobs and are submitted together from
    several driver threads, so the cluster runs them side by side.  Counts are
    taken from the written files, so the summary describes exactly what was
    kept for review.  Returns (check_name, offending), one row per check.
    """
    spark = shop.posts.sparkSession
    checks = quality_checks(shop, period)
    base = review_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        futures = {
            name: pool.submit(_keep_for_review, check, summed, f"{base}/{name}")
            for name, (check, summed) in checks.items()
        }
        counts = [(name, future.result()) for name, future in futures.items()]
    return spark.createDataFrame(counts, "check_name string, offending bigint")
