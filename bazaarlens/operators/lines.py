"""Order lines rebuilt from the item attribute table.

Every order line of the shop appears three times: in the customer's order
(``shop_order``), in the vendor sub-order of the line's vendor
(``shop_order_vendor``) and, when refunded, under the refund post
(``shop_order_refund``).  The product and vendor reports read vendor sub-order
lines ("sales") and refund lines; the order report reads the customer order's
own lines and the refund lines.  A line counts in the period of its *parent*
order, and only when that parent order is completed: the sub-order's and the
refund's own status and date are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period
from bazaarlens.functions.numbers import num
from bazaarlens.operators.eav import (
    Link,
    attribute_bags,
    attribute_sets,
    expand_counts,
    explode_chain,
    rows_of_entities,
)
from bazaarlens.sources.shop import COMPLETED, ORDER, REFUND, VENDOR_ORDER, Shop

# Item attribute keys the reports read.
PRODUCT_ID = "_product_id"
QTY = "_qty"
LINE_TOTAL = "_line_total"
COMMISSION = "_vendor_commission"
LINE_KEYS = (PRODUCT_ID, QTY, LINE_TOTAL, COMMISSION)

# Line kinds.
SALE = "sale"
REFUND_LINE = "refund"
KIND_OF_POST_TYPE = {VENDOR_ORDER: SALE, REFUND: REFUND_LINE}

LINE_COLUMNS = ("kind", "product_id", "qty", "total", "commission", "parent_post")


def completed_orders(shop: Shop, period: Period = Period()) -> DataFrame:
    """Completed customer orders whose order date lies in the period.

    With an unbounded period every completed order counts, undated ones included.
    """
    p = shop.posts
    return p.where(
        (F.col("post_type") == ORDER) & (F.col("post_status") == COMPLETED) & period.contains("post_date")
    ).select(F.col("ID").alias("post_id"), "post_date")


def order_months(orders: DataFrame) -> DataFrame:
    """The report months an order counts in: (post_id, month).

    A monthly report's upper bound is 00:00 of the next month's first day,
    inclusive, so an order at exactly that instant counts in both months.
    """
    d = F.col("post_date")
    first = F.to_date(F.date_trunc("month", d))
    on_boundary = d == F.date_trunc("month", d)
    months = F.when(on_boundary, F.array(first, F.add_months(first, -1))).otherwise(F.array(first))
    return orders.where(d.isNotNull()).select("post_id", F.explode(months).alias("month"))


def line_context(shop: Shop, post_types: Iterable[str], parents: DataFrame | None = None) -> DataFrame:
    """Items of the given post types: (order_item_id, post_id, post_type, parent_post[, ...]).

    ``parents`` (optional) keeps only items whose parent order is one of its
    ``post_id`` rows; any further columns of ``parents`` are carried along.
    """
    posts = shop.posts.where(F.col("post_type").isin(list(post_types))).select(
        F.col("ID").alias("post_id"), "post_type", F.col("post_parent").alias("parent_post")
    )
    if parents is not None:
        extra = [c for c in parents.columns if c != "post_id"]
        keyed = parents.withColumnRenamed("post_id", "parent_post")
        posts = posts.join(keyed, "parent_post", "inner" if extra else "left_semi")
    items = shop.order_items.select("order_item_id", F.col("order_id").alias("post_id"))
    return items.join(posts, "post_id")


def order_item_scan(shop: Shop) -> DataFrame:
    """Item attribute rows of the four line keys, with their item's owning post."""
    ctx = line_context(shop, (ORDER, VENDOR_ORDER, REFUND))
    meta = shop.order_itemmeta.where(F.col("meta_key").isin(list(LINE_KEYS)))
    return meta.join(ctx, "order_item_id").select(
        "order_item_id", "post_id", "post_type", F.col("parent_post").alias("post_parent"), "meta_key", "meta_value"
    )


def vendor_line_links() -> list[Link]:
    return [
        Link("product_id", PRODUCT_ID),
        Link("qty", QTY),
        Link("total", LINE_TOTAL),
        Link("commission", COMMISSION, gate=F.col("kind") == F.lit(SALE)),
    ]


def vendor_lines(
    shop: Shop,
    kinds: Iterable[str] = (SALE, REFUND_LINE),
    parents: DataFrame | None = None,
    weighted: bool = False,
    restrict: bool = True,
) -> DataFrame:
    """Sale lines (product, qty, total, commission) and refund lines (product, qty, total).

    Columns: order_item_id, post_id, kind, parent_post, [extra parent columns],
    product_id, qty, total, commission (NULL for refunds) and, if ``weighted``,
    ``weight`` = how many times the row is stored.  With ``parents`` the
    attribute rows are filtered to the items of those parents before they are
    gathered, unless ``restrict`` is off.
    """
    kinds = list(kinds)
    post_types = [t for t, k in KIND_OF_POST_TYPE.items() if k in kinds]
    gather = attribute_bags if weighted else attribute_sets
    kind = F.lit(None).cast("string")
    for post_type, label in KIND_OF_POST_TYPE.items():
        kind = F.when(F.col("post_type") == post_type, F.lit(label)).otherwise(kind)
    ctx = line_context(shop, post_types, parents).withColumn("kind", kind).drop("post_type")
    meta = shop.order_itemmeta
    if parents is not None and restrict:
        meta = rows_of_entities(meta, "order_item_id", ctx)
    attrs = gather(meta, "order_item_id", LINE_KEYS)
    return explode_chain(attrs.join(ctx, "order_item_id"), vendor_line_links(), weighted=weighted)


def sale_lines_wide(shop: Shop) -> DataFrame:
    """Every vendor sub-order line, repeats kept, no date or status filter."""
    rows = expand_counts(vendor_lines(shop, (SALE,), weighted=True))
    return rows.select("order_item_id", "parent_post", "product_id", "qty", "total", "commission")


def refund_lines_wide(shop: Shop) -> DataFrame:
    """Every refund line, repeats kept, no date or status filter."""
    rows = expand_counts(vendor_lines(shop, (REFUND_LINE,), weighted=True))
    return rows.select("order_item_id", "parent_post", "product_id", "qty", "total")


def distinct_lines(
    shop: Shop,
    parents: DataFrame,
    kinds: Iterable[str] = (SALE, REFUND_LINE),
    products: DataFrame | None = None,
    restrict: bool = True,
) -> DataFrame:
    """Distinct lines of counted parent orders, compared as text.

    Two identical lines of one order count once.  ``parents`` holds the
    counted orders' ``post_id`` (plus e.g. ``month``, which then joins the
    distinct key).  ``products`` (optional, one column ``product_id`` bigint)
    drops lines of other products before the shuffle.  ``restrict``
    off reads the attributes of all items (for whole-history runs, where
    filtering them first cannot pay off).
    """
    lines = vendor_lines(shop, kinds, parents, restrict=restrict)
    if products is not None:
        keep = products.select(F.col("product_id").alias("__pid"))
        lines = lines.join(keep, F.col("product_id").try_cast("bigint") == F.col("__pid"), "left_semi")
    extra = [c for c in parents.columns if c != "post_id"]
    return lines.select(*extra, *LINE_COLUMNS).distinct()


def sale_lines_distinct(shop: Shop, period: Period) -> DataFrame:
    rows = distinct_lines(shop, completed_orders(shop, period).select("post_id"), (SALE,))
    return rows.select("product_id", "qty", "total", "commission", "parent_post")


def refund_lines_distinct(shop: Shop, period: Period) -> DataFrame:
    rows = distinct_lines(shop, completed_orders(shop, period).select("post_id"), (REFUND_LINE,))
    return rows.select("product_id", "qty", "total", "parent_post")


# --- lines of the order report --------------------------------------------

ORDER_LINE_KEYS = (PRODUCT_ID, LINE_TOTAL)


def _product_total_links() -> list[Link]:
    return [Link("product_id", PRODUCT_ID), Link("total", LINE_TOTAL)]


def order_lines_wide(shop: Shop) -> DataFrame:
    """Product lines of customer orders: product and line total per item, repeats kept."""
    attrs = attribute_bags(shop.order_itemmeta, "order_item_id", ORDER_LINE_KEYS)
    ctx = line_context(shop, (ORDER,))
    rows = explode_chain(attrs.join(ctx, "order_item_id"), _product_total_links(), weighted=True)
    return expand_counts(rows).select("order_item_id", "post_id", "product_id", "total")


def refund_lines_by_order(shop: Shop) -> DataFrame:
    """Refund line totals with the refunded order, quantity not involved, repeats kept."""
    attrs = attribute_bags(shop.order_itemmeta, "order_item_id", ORDER_LINE_KEYS)
    ctx = line_context(shop, (REFUND,))
    rows = explode_chain(attrs.join(ctx, "order_item_id"), _product_total_links(), weighted=True)
    return expand_counts(rows).select("order_item_id", "parent_post", "product_id", "total")


def item_product_totals(shop: Shop, meta: DataFrame | None = None) -> DataFrame:
    """Per item: how many product rows it has and the exact sum of its line totals.

    Summing the rows of "each product row times each line total row" equals
    ``n_products * total_sum``; this needs only counts and sums, which Spark
    pre-aggregates map-side, so repeated rows never pile up in one task.
    Items without a product row are dropped (they give no line).
    """
    key = F.col("meta_key")
    meta = shop.order_itemmeta if meta is None else meta
    return (
        meta.where(key.isin(list(ORDER_LINE_KEYS)))
        .groupBy("order_item_id")
        .agg(
            F.count(F.when(key == PRODUCT_ID, F.lit(1))).alias("n_products"),
            F.sum(F.when(key == LINE_TOTAL, num("meta_value"))).alias("total_sum"),
        )
        .where(F.col("n_products") > 0)
    )


def _item_totals_for(shop: Shop, ctx: DataFrame, restrict: bool) -> DataFrame:
    meta = rows_of_entities(shop.order_itemmeta, "order_item_id", ctx) if restrict else None
    return item_product_totals(shop, meta).join(ctx, "order_item_id")


def order_product_totals(
    shop: Shop, orders: DataFrame | None = None, restrict: bool = True
) -> DataFrame:
    """Per customer order: the exact sum of its product line totals (repeats count)."""
    ctx = line_context(shop, (ORDER,))
    if orders is not None:
        ctx = ctx.join(orders.select("post_id"), "post_id", "left_semi")
    rows = _item_totals_for(shop, ctx, restrict and orders is not None)
    return rows.groupBy("post_id").agg(
        F.sum(F.col("n_products") * F.col("total_sum")).cast("decimal(38,6)").alias("product_total")
    )


def order_refund_totals(
    shop: Shop, orders: DataFrame | None = None, restrict: bool = True
) -> DataFrame:
    """Per refunded order: the exact sum of its refund line totals over all its refunds."""
    ctx = line_context(shop, (REFUND,), None if orders is None else orders.select("post_id"))
    rows = _item_totals_for(shop, ctx, restrict and orders is not None)
    return rows.groupBy("parent_post").agg(
        F.sum(F.col("n_products") * F.col("total_sum")).cast("decimal(38,6)").alias("refund_total")
    )


def order_line_totals(shop: Shop, orders: DataFrame, restrict: bool = True) -> DataFrame:
    """Per counted order: its product line total and its refund line total, in one attribute pass.

    Items of the orders themselves and of their refunds are gathered together,
    so the attribute table is scanned and aggregated once.  Columns: post_id,
    product_total (NULL without product lines or line totals), refund_sum
    (signed; NULL without refund lines or totals).
    """
    order_items = line_context(shop, (ORDER,)).join(orders.select("post_id"), "post_id", "left_semi").select(
        "order_item_id", F.lit(ORDER).alias("post_type"), F.col("post_id").alias("order_key")
    )
    refund_items = line_context(shop, (REFUND,), orders.select("post_id")).select(
        "order_item_id", F.lit(REFUND).alias("post_type"), F.col("parent_post").alias("order_key")
    )
    ctx = order_items.unionByName(refund_items)
    rows = _item_totals_for(shop, ctx, restrict)
    amount = F.col("n_products") * F.col("total_sum")
    return rows.groupBy(F.col("order_key").alias("post_id")).agg(
        F.sum(F.when(F.col("post_type") == ORDER, amount)).cast("decimal(38,6)").alias("product_total"),
        F.sum(F.when(F.col("post_type") == REFUND, amount)).cast("decimal(38,6)").alias("refund_sum"),
    )
