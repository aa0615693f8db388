"""Patterns in what sells: subtotals, products bought together, lasting changes of a vendor's sales."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.dates import parse_day
from bazaarlens.functions.numbers import NUMBER
from bazaarlens.operators.dims import product_owner
from bazaarlens.operators.lines import PRODUCT_ID, completed_orders, line_context
from bazaarlens.operators.sales import dated_orders, month_of, outer_trimmed, post_values, vendor_sales
from bazaarlens.plans.reports import PAYMENT_TITLE, month_range
from bazaarlens.sources.shop import ORDER, Shop


def sales_subtotals(shop: Shop, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Orders and sales by month, vendor and payment method, with every subtotal and the grand total.

    ``level`` names the columns that a row is for; the others are NULL.  An order
    counts once in each total, also when several vendors share it: totals over
    vendors are made from whole orders, all others from each vendor's part.
    """
    first, last = month_range(first_month, last_month)
    orders = dated_orders(shop).select("post_id", month_of("post_date").alias("month")).where(F.col("month").between(first, last))
    titles = post_values(shop, PAYMENT_TITLE, F.lower(outer_trimmed(F.col("meta_value")))).groupBy("post_id").agg(F.min("value").alias("payment_method"))
    parts = vendor_sales(shop, orders).groupBy("post_id", "month", "vendor_id").agg(F.sum("amount").alias("amount")).join(titles, "post_id", "left")
    whole = parts.groupBy("post_id", "month", "payment_method").agg(F.sum("amount").alias("amount"))

    def totals(rows: DataFrame, always: list[str]) -> DataFrame:
        names = ["month", "vendor_id", "payment_method"]
        columns = [F.col(c) for c in names if c in rows.columns]
        sets = [[F.col(c) for c in (*always, *some)] for some in ([], ["month"], ["payment_method"], ["month", "payment_method"])]
        level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in names if c in rows.columns])
        summed = rows.groupingSets(sets, *columns).agg(level.alias("level"), F.count("*").alias("orders"), F.sum("amount").cast(NUMBER).alias("total_sold"))
        vendor = F.col("vendor_id") if always else F.lit(None).cast("bigint").alias("vendor_id")
        return summed.select("level", "month", vendor, "payment_method", "orders", "total_sold")

    return totals(parts, ["vendor_id"]).union(totals(whole, [])).where("orders > 0")


def products_bought_together(shop: Shop, least_orders: int = 5, least_share: float = 0.001) -> DataFrame:
    """Sets of two or more products that at least ``least_orders`` completed orders and ``least_share`` of them hold.

    ``lift`` compares how often a set is bought with what chance would give if its
    products were bought independently.  Sets are grown from frequent products
    only, in one group of orders per product, so pairs are never listed.
    """
    items = line_context(shop, (ORDER,)).join(completed_orders(shop).select("post_id"), "post_id", "left_semi").select("order_item_id", "post_id")
    bought = shop.order_itemmeta.where(F.col("meta_key") == PRODUCT_ID).select("order_item_id", F.col("meta_value").try_cast("bigint").alias("product_id"))
    known = bought.join(items, "order_item_id").join(product_owner(shop), "product_id", "left_semi")
    baskets = known.groupBy("post_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint()
    n = baskets.count()
    if not n:
        return shop.posts.sparkSession.createDataFrame([], "products array<bigint>, orders bigint, lift double")
    least = max(least_orders, math.ceil(least_share * n - 1e-9))
    # Half an order below the bound, so that rounding cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n)).fit(baskets).freqItemsets.where(F.col("freq") >= least).checkpoint()
    shares = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))
    members = sets.withColumn("item", F.explode("products")).join(shares, "item").groupBy("products", "orders").agg(F.sort_array(F.collect_list("share")).alias("shares"))
    chance = F.aggregate("shares", F.lit(1.0), lambda so_far, share: so_far * share)
    return members.select("products", "orders", (F.col("orders") / n / chance).alias("lift"))


# Costs closer than this are equal: they differ by rounding only.
TIE = 1e-9


def level_segments(counts: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Cut days into segments of about constant level: (first day, day after the last).

    Each segment costs what its counts would under their mean rate, plus a fixed
    price that keeps chance from making segments.  The cheapest cut is found from
    the end: the best cut from a day on is a segment and the best cut after it.
    Of equal cuts the one with the fewest segments holds, then the earliest starts.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [(0, n)]
    total = np.append(0, np.cumsum(counts))
    price = 2 * math.log(n)
    cost, pieces, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        k, days = total[ends] - total[start], ends - start
        full = price - 2 * k * np.log(np.maximum(k, 1) / days) + cost[ends]
        least = full.min()
        if not np.isfinite(least):
            continue
        near = np.flatnonzero(full <= least + TIE * max(1.0, abs(least)))
        best = near[np.argmin(pieces[ends[near]])]
        cost[start], pieces[start], after[start] = full[best], pieces[ends[best]] + 1, ends[best]
    found, start = [], 0
    while start < n:
        found.append((start, int(after[start])))
        start = found[-1][1]
    return found


def vendor_sales_breaks(shop: Shop, start: str | dt.date, end: str | dt.date, shortest: int = 28) -> DataFrame:
    """Per vendor, stretches of at least ``shortest`` days with a steady number of daily orders.

    A vendor without lasting changes has one row for the whole period; each further
    row begins on a day on which its level changed.
    """
    first, last = parse_day(start, "start"), parse_day(end, "end")
    days = (last - first).days + 1
    if days < 1:
        raise ValueError("end is before start")
    orders = dated_orders(shop).select("post_id", F.to_date("post_date").alias("day")).where(F.col("day").between(first, last))
    daily = vendor_sales(shop, orders).select("vendor_id", "day", "post_id").distinct().groupBy("vendor_id", "day").agg(F.count("*").alias("orders"))

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[[(day - first).days for day in rows["day"]]] = rows["orders"]
        found = [
            (rows["vendor_id"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1), counts[a:b].sum(), counts[a:b].sum() / (b - a))
            for a, b in level_segments(counts, shortest)
        ]
        return pd.DataFrame(found, columns=["vendor_id", "segment_start", "segment_end", "orders", "orders_per_day"])

    # A vendor has one row a day at most, however many orders it has.
    return daily.groupBy("vendor_id").applyInPandas(segments, "vendor_id bigint, segment_start date, segment_end date, orders bigint, orders_per_day double")
