"""The four sales reports and the entry point that picks one by name.

* ``by_product``: per product, quantities and totals sold and refunded, the
  net result and its split between vendor payout and store payout.
* ``basic_by_product`` (the default): per product, the net quantity sold.
* ``by_vendor``: the product report rolled up per vendor.
* ``by_order``: per completed order, customer, payment method, order and
  product totals, the fee between them and refunds grossed up by the fee ratio.

Typed reports return snake_case columns with money as doubles rounded to
cents; ``bazaarlens.plans.display`` turns them into the labelled dollar text
the shop shows.  Every report is one lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period, parse_day, parse_month
from bazaarlens.functions.numbers import NUMBER, round2, to_double
from bazaarlens.operators.dims import product_report_dim, vendor_id_param
from bazaarlens.operators.eav import Link, attribute_bags, expand_counts, explode_chain, rows_of_entities
from bazaarlens.operators.lines import (
    completed_orders,
    distinct_lines,
    order_months,
    order_line_totals,
)
from bazaarlens.operators.measures import netted, order_money, product_line_sums, unit_commission
from bazaarlens.sources.shop import Shop

REPORT_METHODS = ("by_product", "basic_by_product", "by_vendor", "by_order")
DEFAULT_METHOD = "basic_by_product"

PRODUCT_REPORT_COLUMNS = (
    "product_id", "product_name", "product_sku", "vendor_id", "vendor_name",
    "quantity_sold", "quantity_refunded", "resulting_quantity",
    "total_sold", "total_refunded", "resulting_total", "vendor_payout", "store_payout",
)
BASIC_REPORT_COLUMNS = ("product_name", "product_sku", "vendor_name", "quantity_sold")
VENDOR_REPORT_COLUMNS = (
    "vendor_id", "vendor_name", "items_sold", "items_refunded", "resulting_items_sold",
    "total_sold", "total_refunded", "resulting_total_sold", "vendor_payout", "store_payout",
)
ORDER_REPORT_COLUMNS = (
    "post_id", "customer_name", "payment_method", "order_total", "product_total", "fee",
    "refund_total", "net_sale",
)
PRODUCT_MONEY = ("total_sold", "total_refunded", "resulting_total", "vendor_payout", "store_payout")
PRODUCT_QUANTITIES = ("quantity_sold", "quantity_refunded", "resulting_quantity")


def name_order(*cols: str) -> list:
    """Sort keys comparing names case- and accent-insensitively, like the shop's database."""
    return [F.collate(F.col(c), "UNICODE_CI_AI") for c in cols]


# --- product and vendor reports --------------------------------------------


def product_rows(
    shop: Shop,
    parents: DataFrame,
    vendor: int | str | None = None,
    by: tuple[str, ...] = (),
    whole_history: bool = False,
) -> DataFrame:
    """Unrounded product measures for lines of the given counted parent orders.

    ``parents`` holds ``post_id`` (plus the ``by`` columns, e.g. ``month``).
    Quantities and totals are exact decimals; payouts are doubles.
    Every measure is multiplied by the product's row multiplier (see
    ``product_report_dim``).  ``whole_history`` says the parents are every
    completed order, so attribute rows are not filtered first.
    """
    vendor = vendor_id_param(vendor)
    products = product_report_dim(shop, vendor).select("product_id") if vendor else None
    lines = distinct_lines(shop, parents, products=products, restrict=not whole_history)
    return product_rows_from_lines(shop, lines, vendor, by)


def product_rows_from_lines(
    shop: Shop,
    lines: DataFrame,
    vendor: int | str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Unrounded product measures from distinct lines.

    ``lines`` has kind, product_id, qty, total, commission (texts), parent_post
    and the ``by`` columns, one row per distinct line; it may come straight
    from the shop tables or from the persisted line table.
    """
    return product_rows_from_sums(shop, product_line_sums(lines, by), vendor, by)


def product_rows_from_sums(
    shop: Shop,
    sums: DataFrame,
    vendor: int | str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Unrounded product measures from per-product line sums (``product_line_sums``).

    The sums are additive: sums of disjoint sets of lines (for example one set
    per order month) can be added up before they come here.
    """
    vendor = vendor_id_param(vendor)
    dim = product_report_dim(shop, vendor).withColumnRenamed("product_id", "product_key")
    joined = sums.join(dim, F.col("product_id").try_cast("bigint") == F.col("product_key"))
    m = netted(joined)
    k = F.col("multiplier").cast("decimal(20,0)")
    scaled = {name: (col * k).cast(NUMBER) for name, col in m.items()}
    # The shop multiplies the sums before netting, so netting is redone on them.
    scaled["resulting_quantity"] = (scaled["quantity_sold"] - F.abs(scaled["quantity_refunded"])).cast(NUMBER)
    scaled["resulting_total"] = (scaled["total_sold"] - scaled["total_refunded"]).cast(NUMBER)
    u = unit_commission()
    vendor_payout = u * to_double(scaled["resulting_quantity"])
    store_payout = to_double(scaled["resulting_total"]) - vendor_payout
    return joined.select(
        *by,
        F.col("product_key").alias("product_id"),
        "product_name",
        "product_sku",
        "vendor_id",
        "vendor_name",
        *[scaled[name].alias(name) for name in PRODUCT_QUANTITIES],
        scaled["total_sold"].alias("total_sold"),
        scaled["total_refunded"].alias("total_refunded"),
        scaled["resulting_total"].alias("resulting_total"),
        vendor_payout.alias("vendor_payout"),
        store_payout.alias("store_payout"),
    )


def round_product_rows(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c) for c in by] + [F.col(c) for c in PRODUCT_REPORT_COLUMNS[:5]]
    cols += [to_double(c).alias(c) for c in PRODUCT_QUANTITIES]
    cols += [round2(c).alias(c) for c in PRODUCT_MONEY]
    return rows.select(*cols)


# Product payouts are doubles; they are summed as exact decimals (10 places, far
# below a cent and above double noise) so a vendor's total does not depend on how
# its products are spread over partitions, then rounded half-even exactly.
PAYOUT_SUM = "decimal(38,10)"


def round2_exact(c) -> "F.Column":
    """Round an exact decimal to cents, halves to even, as a double."""
    return F.bround(F.col(c) if isinstance(c, str) else c, 2).cast("double")


def vendor_rollup(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum unrounded product rows per vendor, then round money to cents."""
    # vendor_name depends on vendor_id alone (one users row per id); grouping by
    # both keeps a hash aggregate instead of a sort-based one for a string min.
    agg = rows.groupBy(*by, "vendor_id", "vendor_name").agg(
        F.sum("quantity_sold").alias("items_sold"),
        F.sum("quantity_refunded").alias("items_refunded"),
        F.sum("resulting_quantity").alias("resulting_items_sold"),
        F.sum("total_sold").alias("total_sold"),
        F.sum("total_refunded").alias("total_refunded"),
        F.sum("resulting_total").alias("resulting_total_sold"),
        F.sum(F.col("vendor_payout").cast(PAYOUT_SUM)).alias("vendor_payout"),
        F.sum(F.col("store_payout").cast(PAYOUT_SUM)).alias("store_payout"),
    )
    return agg.select(
        *by,
        "vendor_id",
        "vendor_name",
        *[to_double(c).alias(c) for c in ("items_sold", "items_refunded", "resulting_items_sold")],
        *[round2_exact(c).alias(c) for c in ("total_sold", "total_refunded", "resulting_total_sold", "vendor_payout", "store_payout")],
    )


def period_parents(shop: Shop, period: Period) -> DataFrame:
    """The counted parent orders of a period: (post_id)."""
    return completed_orders(shop, period).select("post_id")


def _period_product_rows(
    shop: Shop, period: Period, vendor: int | str | None, lines: DataFrame | None
) -> DataFrame:
    if lines is not None:
        return product_rows_from_lines(shop, lines, vendor)
    return product_rows(shop, period_parents(shop, period), vendor, whole_history=period.unbounded)


def product_report_rows(
    shop: Shop, period: Period = Period(), vendor: int | str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """The product report's rows, rounded, in no particular order.

    ``lines`` (optional) are the period's distinct lines already built, for
    example read from the persisted line table; otherwise they are rebuilt
    from the attribute table.
    """
    return round_product_rows(_period_product_rows(shop, period, vendor, lines))


def report_by_product(
    shop: Shop, period: Period = Period(), vendor: int | str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Per-product sales, refunds, net totals and payout split, sorted by vendor and product name."""
    rows = product_report_rows(shop, period, vendor, lines)
    return rows.orderBy(*name_order("vendor_name", "product_name"), "product_id")


def report_basic_by_product(
    shop: Shop, period: Period = Period(), vendor: int | str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Net quantity sold per product with name, SKU and vendor name."""
    rows = _period_product_rows(shop, period, vendor, lines)
    return rows.orderBy(*name_order("vendor_name", "product_name"), "product_id").select(
        "product_name", "product_sku", "vendor_name", to_double("resulting_quantity").alias("quantity_sold")
    )


def report_by_vendor(
    shop: Shop, period: Period = Period(), vendor: int | str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Per-vendor totals of the product report, sorted by vendor name."""
    rows = vendor_rollup(_period_product_rows(shop, period, vendor, lines))
    return rows.orderBy(*name_order("vendor_name"), "vendor_id")


def month_range(first_month: str | dt.date, last_month: str | dt.date) -> tuple[dt.date, dt.date]:
    first = parse_month(first_month, "first_month")
    last = parse_month(last_month, "last_month")
    if last < first:
        raise ValueError("last_month is before first_month")
    return first, last


def monthly_parents(shop: Shop, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """(post_id, month) for every counted order and report month it falls in."""
    first, last = month_range(first_month, last_month)
    last_day = last.replace(day=calendar.monthrange(last.year, last.month)[1])
    orders = completed_orders(shop, Period(first, last_day))
    months = order_months(orders)
    return months.where((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))


def report_by_product_monthly(
    shop: Shop, first_month: str | dt.date = "2021-01", last_month: str | dt.date = "2025-12"
) -> DataFrame:
    """The product report of every calendar month in one run, with a ``month`` column."""
    rows = product_rows(shop, monthly_parents(shop, first_month, last_month), by=("month",))
    return round_product_rows(rows, ("month",))


def report_by_vendor_monthly(
    shop: Shop, first_month: str | dt.date = "2021-01", last_month: str | dt.date = "2025-12"
) -> DataFrame:
    """Monthly vendor statements: the vendor report of every calendar month in one run."""
    rows = product_rows(shop, monthly_parents(shop, first_month, last_month), by=("month",))
    return vendor_rollup(rows, ("month",))


# --- order report -------------------------------------------------------------

PAYMENT_TITLE = "_payment_method_title"
FIRST_NAME = "_billing_first_name"
LAST_NAME = "_billing_last_name"
ORDER_TOTAL = "_order_total"
ORDER_ATTRIBUTE_KEYS = (PAYMENT_TITLE, FIRST_NAME, LAST_NAME, ORDER_TOTAL)


def order_attributes(shop: Shop, orders: DataFrame | None = None, restrict: bool = True) -> DataFrame:
    """Order attributes made wide, with the number of times each row is stored.

    The payment title drives (posts without one give no row), then the first
    name, the last name and the order total chain after it.  Columns: post_id,
    payment_method, first_name, last_name, order_total (text), customer_name,
    weight.
    """
    before, after = (orders, None) if restrict else (None, orders)
    meta = shop.postmeta if before is None else rows_of_entities(shop.postmeta, "post_id", before)
    bags = attribute_bags(meta, "post_id", ORDER_ATTRIBUTE_KEYS, within=after)
    links = [
        Link("payment_method", PAYMENT_TITLE),
        Link("first_name", FIRST_NAME),
        Link("last_name", LAST_NAME),
        Link("order_total", ORDER_TOTAL),
    ]
    rows = explode_chain(bags, links, weighted=True)
    return rows.select(
        "post_id", "payment_method", "first_name", "last_name", "order_total",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "weight",
    )


def order_attributes_wide(shop: Shop) -> DataFrame:
    """Every post's order attributes, repeats kept."""
    return expand_counts(order_attributes(shop))


def order_rows(shop: Shop, period: Period = Period()) -> DataFrame:
    """Unrounded order measures, one weighted row per order and attribute row."""
    orders = completed_orders(shop, period).select("post_id")
    restrict = not period.unbounded
    attrs = order_attributes(shop, orders, restrict).withColumnRenamed("order_total", "order_total_text")
    totals = order_line_totals(shop, orders, restrict)
    rows = attrs.join(totals, "post_id", "left")
    m = order_money()
    return rows.select(
        "post_id", "customer_name", "payment_method", *[m[name].alias(name) for name in m], "weight"
    )


def report_by_order(shop: Shop, period: Period = Period()) -> DataFrame:
    """Per completed order: customer, payment, totals, fee, grossed-up refunds and net sale."""
    rows = order_rows(shop, period).select(
        "post_id",
        "customer_name",
        "payment_method",
        round2("order_total").alias("order_total"),
        round2("product_total").alias("product_total"),
        round2("fee").alias("fee"),
        round2("refund_grossed").alias("refund_total"),
        round2("net_sale").alias("net_sale"),
        "weight",
    )
    return expand_counts(rows)


def report_by_payment_method(shop: Shop, period: Period = Period()) -> DataFrame:
    """The order report summed per payment method title.

    Titles that differ only in letter case or outer spaces are one method, shown
    in the spelling that comes first; orders without a title value are one group.
    Amounts are summed exactly before they are rounded to cents.
    """
    title = F.trim("payment_method")
    # An order stored with repeated attributes counts as often as in the order report.
    times = F.col("weight").cast("decimal(9,0)")
    amount = lambda name: F.sum(F.col(name).try_cast("decimal(28,8)") * times)
    sums = order_rows(shop, period).groupBy(F.lower(title).alias("method")).agg(
        F.min(title).alias("payment_method"),
        F.countDistinct("post_id").alias("orders"),
        *[amount(name).alias(name) for name in ("order_total", "fee", "refund_grossed", "net_sale")],
    )
    return sums.select(
        "payment_method", "orders", round2_exact("order_total").alias("order_total"), round2_exact("fee").alias("fee"),
        round2_exact("refund_grossed").alias("refund_total"), round2_exact("net_sale").alias("net_sale"),
    )


# --- entry point ---------------------------------------------------------------


def report(
    shop: Shop,
    method: str | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    vendor: int | str | None = None,
    today: dt.date | None = None,
    line_table: DataFrame | None = None,
) -> DataFrame:
    """Run one report by name.

    ``method`` defaults to ``basic_by_product``; ``start`` to the first day of
    the current month and ``end`` to today; ``vendor`` 0 or blank means all
    vendors (``by_order`` has no vendor filter).  With ``line_table`` (the
    persisted line table) the product and vendor reports read their lines
    from it instead of rebuilding them.  An unknown method or an unparsable
    date raises ``ValueError``; a report without rows is an empty DataFrame
    with the report's schema.
    """
    method = (method or DEFAULT_METHOD).strip()
    if method not in REPORT_METHODS:
        raise ValueError(f"unknown report method {method!r}; choose one of {', '.join(REPORT_METHODS)}")
    today = today or dt.date.today()
    first = parse_day(start, "start") or today.replace(day=1)
    last = parse_day(end, "end") or today
    period = Period(first, last)
    vendor_id = vendor_id_param(vendor)
    lines = None
    if line_table is not None and method != "by_order":
        from bazaarlens.plans.line_facts import period_lines_from_facts

        lines = period_lines_from_facts(shop, line_table, period)
    if method == "by_product":
        return report_by_product(shop, period, vendor_id, lines)
    if method == "basic_by_product":
        return report_basic_by_product(shop, period, vendor_id, lines)
    if method == "by_vendor":
        return report_by_vendor(shop, period, vendor_id, lines)
    return report_by_order(shop, period)
