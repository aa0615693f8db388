"""Reports that explain or settle what the sales reports show.

* ``order_vendor_reconciliation``: why an order's own lines and the product
  report disagree, order by order.
* ``vendor_settlements_monthly``: what each vendor is owed every month, with
  corrections for refunds that arrive after an order's month was settled.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.dates import Period
from bazaarlens.functions.numbers import NUMBER, num, to_double
from bazaarlens.operators.dims import product_report_dim
from bazaarlens.operators.lines import LINE_COLUMNS, REFUND_LINE, SALE, completed_orders, order_product_totals, vendor_lines
from bazaarlens.operators.measures import unit_commission
from bazaarlens.plans.reports import PAYOUT_SUM, month_range
from bazaarlens.sources.shop import REFUND, Shop


def order_vendor_reconciliation(shop: Shop, period: Period = Period()) -> DataFrame:
    """Per completed order, four sums of its lines, each closer to the product report.

    ``order_lines`` are the order's own lines, ``vendor_lines`` those of its vendor
    sub-orders, ``distinct_lines`` the same with repeats counted once, and
    ``reported`` what the product report makes of them: products that are gone or
    not a vendor's are left out, those joined several times are multiplied.
    ``gap`` is the difference between the first and the last.
    """
    orders = completed_orders(shop, period).select("post_id")
    restrict = not period.unbounded
    lines = vendor_lines(shop, (SALE,), orders, weighted=True, restrict=restrict)
    distinct = lines.groupBy(*LINE_COLUMNS).agg(F.sum("weight").alias("copies"))
    products = product_report_dim(shop).select(F.col("product_id").alias("product_key"), F.col("multiplier").cast("decimal(20,0)").alias("k"))
    rated = distinct.join(products, F.col("product_id").try_cast("bigint") == F.col("product_key"), "left").withColumn("amount", num("total"))
    sums = rated.groupBy(F.col("parent_post").alias("post_id")).agg(
        F.sum(F.col("amount") * F.col("copies").cast("decimal(20,0)")).cast(NUMBER).alias("vendor_lines"),
        F.sum("amount").cast(NUMBER).alias("distinct_lines"),
        F.sum(F.col("amount") * F.col("k")).cast(NUMBER).alias("reported"),
    )
    own = order_product_totals(shop, orders, restrict).withColumnRenamed("product_total", "order_lines")
    or_zero = lambda name: F.coalesce(F.col(name), F.lit(0).cast(NUMBER))
    names = ("order_lines", "vendor_lines", "distinct_lines", "reported")
    return orders.join(own, "post_id", "left").join(sums, "post_id", "left").select(
        "post_id", *[or_zero(name).alias(name) for name in names],
        (or_zero("order_lines") - or_zero("reported")).cast(NUMBER).alias("gap"),
    )


def vendor_settlements_monthly(shop: Shop, first_month: str | dt.date = "2021-01", last_month: str | dt.date = "2025-12") -> DataFrame:
    """Per month and vendor: the payout for the month's orders, and corrections of earlier months.

    An order belongs to the calendar month of its date.  Its payout is settled in
    that month with the refunds known by then; a refund dated later lowers the
    settlement of its own month instead.  Undated refunds count from the start.
    Vendors appear in months in which their products were sold or refunded late.
    """
    first, last = month_range(first_month, last_month)
    month_of = lambda date: F.to_date(F.date_trunc("month", date))
    orders = completed_orders(shop, Period(first, last.replace(day=calendar.monthrange(last.year, last.month)[1])))
    parents = orders.select("post_id", month_of("post_date").alias("month")).where(F.col("month") <= F.lit(last))
    refunds = shop.posts.where(F.col("post_type") == REFUND).select(F.col("ID").alias("post_id"), month_of("post_date").alias("filed"))
    lines = vendor_lines(shop, parents=parents).join(refunds, "post_id", "left")

    # A line counts once, from the month in which it was first known.
    known = F.greatest("month", "filed")
    distinct = lines.groupBy("month", *LINE_COLUMNS).agg(F.min(known).alias("since"), F.collect_set(known).alias("seen"))
    events = distinct.withColumn("settled", F.explode("seen")).where(F.col("settled") <= F.lit(last))
    new = F.col("settled") == F.col("since")
    sold, refunded = F.col("kind") == SALE, F.col("kind") == REFUND_LINE
    sums = events.groupBy("month", "product_id", "settled").agg(
        F.count(F.when(sold, 1)).alias("sale_rows"),
        F.sum(F.when(sold, num("qty"))).cast(NUMBER).alias("qty_sum"),
        F.sum(F.when(sold, num("commission"))).cast(NUMBER).alias("commission_sum"),
        F.sum(F.when(refunded & new, num("qty"))).cast(NUMBER).alias("qty_refunded"),
    )

    # One window row per month with news of a product's sales of one order month; sales all stand in the first.
    history = Window.partitionBy("month", "product_id").orderBy("settled")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(NUMBER)
    running = sums.select(
        "month", "product_id", "settled", F.col("sale_rows").alias("sales_now"),
        *[F.first(name).over(so_far).alias(name) for name in ("sale_rows", "qty_sum", "commission_sum")],
        F.abs(F.coalesce(F.sum("qty_refunded").over(so_far), zero)).cast(NUMBER).alias("returned"),
    ).withColumn("returned_before", F.lag("returned").over(history))
    late = F.col("settled") > F.col("month")
    # Without an entry in the order's own month nothing was sold, and the unit commission is NULL.
    units = F.when(late, F.coalesce("returned_before", zero) - F.col("returned")).otherwise(F.col("qty_sum") - F.col("returned"))
    k = F.col("multiplier").cast("decimal(20,0)")
    products = product_report_dim(shop).withColumnRenamed("product_id", "product_key")
    payouts = running.where(late | (F.col("sales_now") > 0)).join(products, F.col("product_id").try_cast("bigint") == F.col("product_key"))
    payout = (unit_commission() * to_double((units * k).cast(NUMBER))).cast(PAYOUT_SUM)
    cents = lambda which: F.bround(F.coalesce(F.sum(F.when(which, payout)), F.lit(0).cast(PAYOUT_SUM)), 2)
    settled = payouts.groupBy(F.col("settled").alias("month"), "vendor_id", "vendor_name").agg(
        cents(~late).alias("new_payout"), cents(late).alias("late_correction")
    )
    return settled.select(
        "month", "vendor_id", "vendor_name", to_double("new_payout").alias("new_payout"),
        to_double("late_correction").alias("late_correction"), to_double(F.col("new_payout") + F.col("late_correction")).alias("settlement"),
    )
