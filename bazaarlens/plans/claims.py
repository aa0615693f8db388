"""Money that does not add up: unpaid commissions and refunds without matching lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import NUMBER, to_double
from bazaarlens.operators.dims import product_owner
from bazaarlens.operators.lines import COMMISSION, LINE_TOTAL, PRODUCT_ID, QTY, line_context
from bazaarlens.operators.sales import dated_orders, largest_numbers
from bazaarlens.sources.shop import ORDER, REFUND, VENDOR_ORDER, Shop


def missing_commission_claims(shop: Shop) -> DataFrame:
    """Vendor lines of completed orders without a usable commission, and what they would have earned.

    The rate in force at a sale is that of the same product's latest earlier line
    with a commission between 0 and its total; of lines at the same time the one
    with the highest id counts.  Lines without such a predecessor have no rate.
    """
    orders = dated_orders(shop).withColumnRenamed("post_date", "order_date")
    items = line_context(shop, (VENDOR_ORDER,), orders).select("order_item_id", F.col("parent_post").alias("order_id"), "order_date")
    numbers = largest_numbers(shop.order_itemmeta, "order_item_id", {"product": PRODUCT_ID, "total": LINE_TOTAL, "commission": COMMISSION})
    lines = items.join(numbers, "order_item_id").where("product is not null and total > 0").withColumn("product_id", F.col("product").try_cast("bigint")).where("product_id is not null")
    lines = lines.withColumn("day", F.to_date("order_date"))
    rate = F.when((F.col("commission") > 0) & (F.col("commission") <= F.col("total")), to_double("commission") / to_double("total"))

    # The rate after each moment of a product's sales, then before it: first within
    # the day, else from the last earlier day.  So a best-seller's lines are never
    # all sorted in one task.
    known = lines.withColumn("rate", rate).where("rate is not null").groupBy("product_id", "day", "order_date").agg(F.max_by("rate", "order_item_id").alias("rate"))
    claims = lines.where("commission is null or commission <= 0")
    moments = known.unionByName(claims.select("product_id", "day", "order_date").distinct(), allowMissingColumns=True)
    moments = moments.groupBy("product_id", "day", "order_date").agg(F.max("rate").alias("rate"))
    earlier = Window.partitionBy("product_id", "day").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.withColumn("rate_before", F.last("rate", ignorenulls=True).over(earlier))
    days = moments.groupBy("product_id", "day").agg(F.max_by("rate", F.when(F.col("rate").isNotNull(), F.col("order_date"))).alias("rate"))
    past = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("product_id", "day", F.last("rate", ignorenulls=True).over(past).alias("carried"))

    rates = within.join(carried, ["product_id", "day"]).select("product_id", "order_date", F.coalesce("rate_before", "carried").alias("rate"))
    return claims.join(rates, ["product_id", "order_date"]).join(product_owner(shop), "product_id", "left").select(
        "order_item_id", "order_id", "vendor_id", "product_id", "order_date", "total", "rate", (F.col("rate") * to_double("total")).alias("expected_commission")
    )


def refund_reconciliation(shop: Shop) -> DataFrame:
    """Per refunded order: money paid back against the refunded lines, and items refunded beyond the quantity sold."""
    orders = shop.posts.where(F.col("post_type") == ORDER).select(F.col("ID").alias("order_id"))
    refunds = shop.posts.where(F.col("post_type") == REFUND).select(F.col("ID").alias("post_id"), F.col("post_parent").alias("order_id")).join(orders, "order_id", "left_semi")
    zero = F.lit(0).cast(NUMBER)
    amounts = largest_numbers(shop.postmeta, "post_id", {"amount": "_refund_amount"})
    paid = refunds.join(amounts, "post_id", "left").groupBy("order_id").agg(F.count("*").alias("refunds"), F.sum(F.coalesce("amount", zero)).alias("refund_amount"))

    keys = {"total": LINE_TOTAL, "tax": "_line_tax", "refunded_item": "_refunded_item_id", "qty": QTY}
    numbers = largest_numbers(shop.order_itemmeta, "order_item_id", keys)
    items = shop.order_items.select("order_item_id", F.col("order_id").alias("post_id")).join(refunds, "post_id").join(numbers, "order_item_id", "left")
    lines = items.groupBy("order_id").agg((-F.sum(F.coalesce("total", zero) + F.coalesce("tax", zero))).alias("line_refunds"))
    returned = items.where("refunded_item != 0").groupBy("order_id", F.col("refunded_item").cast("bigint").alias("order_item_id")).agg(F.abs(F.sum(F.coalesce("qty", zero))).alias("returned"))
    beyond = returned.join(numbers.select("order_item_id", "qty"), "order_item_id").where("returned > qty").groupBy("order_id").agg(F.count("*").alias("over_refunded_items"))

    money = lambda c: F.coalesce(c, zero).cast(NUMBER)
    return paid.join(lines, "order_id", "left").join(beyond, "order_id", "left").select(
        "order_id", "refunds", money("refund_amount").alias("refund_amount"), money("line_refunds").alias("line_refunds"),
        (money("refund_amount") - money("line_refunds")).cast(NUMBER).alias("unexplained"), F.coalesce("over_refunded_items", F.lit(0)).cast("bigint").alias("over_refunded_items"),
    )
