"""Vendors' sales line by line and cleaned attribute values, shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import num
from bazaarlens.operators.dims import product_owner, vendor_dim
from bazaarlens.operators.lines import SALE, completed_orders, distinct_lines
from bazaarlens.sources.shop import Shop


def outer_trimmed(text: Column) -> Column:
    """A text without white space around it; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit(""))


def month_of(date: Column | str) -> Column:
    return F.to_date(F.date_trunc("month", date))


def dated_orders(shop: Shop) -> DataFrame:
    """(post_id, post_date) of every completed order with a date."""
    return completed_orders(shop).where("post_date is not null")


def vendor_sales(shop: Shop, orders: DataFrame, restrict: bool = False) -> DataFrame:
    """Distinct sale lines of the given orders for products that a vendor owns.

    Columns: those of ``orders`` (``post_id`` and what depends on it), vendor_id
    and amount, the exact line total.  ``restrict`` filters attribute rows to the
    orders' items first, which pays off for a small part of the history.
    """
    extra = [c for c in orders.columns if c != "post_id"]
    vendors = vendor_dim(shop).select("vendor_id").distinct()
    products = product_owner(shop).join(vendors, "vendor_id", "left_semi").withColumnRenamed("product_id", "product_key")
    lines = distinct_lines(shop, orders, (SALE,), restrict=restrict)
    return lines.join(products, F.col("product_id").try_cast("bigint") == F.col("product_key")).select(
        F.col("parent_post").alias("post_id"), *extra, "vendor_id", num("total").alias("amount")
    )


def post_values(shop: Shop, key: str, value: Column) -> DataFrame:
    """(post_id, value): the different non-NULL values of one attribute of each post."""
    rows = shop.postmeta.where(F.col("meta_key") == key).select("post_id", value.alias("value"))
    return rows.where("value is not null").distinct()


def largest_numbers(meta: DataFrame, entity: str, keys: dict[str, str]) -> DataFrame:
    """One row per entity with the largest number stored under each key; repeated rows change nothing.

    ``keys`` maps output columns to attribute keys; a column is NULL without a
    non-NULL value.
    """
    wanted = meta.where(F.col("meta_key").isin(list(keys.values())))
    return wanted.groupBy(entity).agg(*[F.max(F.when(F.col("meta_key") == key, num("meta_value"))).alias(name) for name, key in keys.items()])
