"""Who buys: returning customers, customers per vendor, and customers under several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bazaarlens.operators.sales import dated_orders, month_of, outer_trimmed, post_values, vendor_sales
from bazaarlens.sources.shop import ORDER, Shop

BILLING_EMAIL = "_billing_email"


def order_customers(shop: Shop) -> DataFrame:
    """(post_id, customer): billing e-mails of each post, letter case and outer white space aside."""
    return post_values(shop, BILLING_EMAIL, F.lower(outer_trimmed(F.col("meta_value")))).withColumnRenamed("value", "customer")


def customer_retention_monthly(shop: Shop) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    One row per first month (the cohort) and month in which any of its customers
    ordered.  An order with several e-mails counts for each of them.
    """
    bought = dated_orders(shop).select("post_id", month_of("post_date").alias("month")).join(order_customers(shop), "post_id")
    active = bought.groupBy("customer", "month").agg(F.count("*").alias("orders"))
    first = active.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    per_month = active.join(first, "customer").groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    # Customers of one cohort may share an order, which counts once.
    orders = bought.join(first, "customer").select("cohort_month", "month", "post_id").distinct().groupBy("cohort_month", "month").agg(F.count("*").alias("orders"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    later = F.months_between("month", "cohort_month").cast("int")
    return per_month.join(orders, ["cohort_month", "month"]).join(sizes, "cohort_month").select("cohort_month", later.alias("months_later"), "customers", "orders", "cohort_size")


# Sizes of the mergeable summaries: customers within about 1 %, order values within about 1 % of their rank.
CUSTOMER_SKETCH, VALUE_SKETCH = 14, 400

SUMMARY = "vendor_id bigint, month date, orders bigint, customers binary, amounts binary"


def vendor_month_summaries(shop: Shop) -> DataFrame:
    """Per vendor and month: order count and mergeable summaries of its customers and order values."""
    orders = dated_orders(shop).select("post_id", month_of("post_date").alias("month"))
    values = vendor_sales(shop, orders).groupBy("vendor_id", "month", "post_id").agg(F.sum("amount").cast("double").alias("amount"))
    customers = values.join(order_customers(shop), "post_id").groupBy("vendor_id", "month").agg(F.hll_sketch_agg("customer", CUSTOMER_SKETCH).alias("customers"))
    amounts = values.groupBy("vendor_id", "month").agg(F.count("*").alias("orders"), F.kll_sketch_agg_double("amount", VALUE_SKETCH).alias("amounts"))
    return amounts.join(customers, ["vendor_id", "month"], "left").select("vendor_id", "month", "orders", "customers", "amounts")


def vendor_customer_kpis(shop: Shop, summary_dir: str) -> DataFrame:
    """Orders, different customers and typical order values per vendor for months, quarters, years and all time.

    Writes one summary per vendor and month to ``summary_dir`` (a new folder) and
    answers every span from these.  Counts of orders are exact, those of customers
    and the two order values are close estimates.
    """
    vendor_month_summaries(shop).write.parquet(summary_dir)
    return kpis_from_summaries(shop.posts.sparkSession.read.schema(SUMMARY).parquet(summary_dir))


def kpis_from_summaries(summaries: DataFrame) -> DataFrame:
    """The figures of ``vendor_customer_kpis`` for the months that the summaries cover."""
    start = lambda unit: F.to_date(F.date_trunc(unit, "month"))
    span = lambda name, day: F.struct(F.lit(name).alias("span"), day.alias("first_day"))
    spans = F.array(span("month", F.col("month")), span("quarter", start("quarter")), span("year", start("year")), span("all", F.lit(None).cast("date")))
    merged = summaries.select("vendor_id", "orders", "customers", "amounts", F.inline(spans)).groupBy("vendor_id", "span", "first_day").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("amounts").alias("amounts")
    )
    reached = lambda share: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(share)))
    return merged.select(
        "vendor_id", "span", "first_day", "orders", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("bigint").alias("customers"),
        reached(0.5).alias("median_order"), reached(0.95).alias("p95_order"),
    )


@F.pandas_udf(StringType())
def bare_letters(names: pd.Series) -> pd.Series:
    """Lower-case letters and digits of a name, without accents, spaces and punctuation."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"))


def _one_left_out(name: Column) -> Column:
    """The name itself and all texts that lack one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def customer_spelling_matches(shop: Shop) -> DataFrame:
    """Pairs of billing e-mails whose orders have the same country and names at most one edit apart.

    Names one edit apart become equal when the right character is left out of one
    or both, so they are looked up by these shorter texts instead of compared with
    all others.  Returns (email_a, email_b, edits).
    """
    keys = {"email": BILLING_EMAIL, "first": "_billing_first_name", "last": "_billing_last_name", "country": "_billing_country"}
    orders = shop.posts.where(F.col("post_type") == ORDER).select(F.col("ID").alias("post_id"))
    stored = shop.postmeta.where(F.col("meta_key").isin(list(keys.values())) & outer_trimmed(F.col("meta_value")).isNotNull())
    billed = stored.groupBy("post_id").agg(*[F.min(F.when(F.col("meta_key") == key, F.col("meta_value"))).alias(name) for name, key in keys.items()])
    plain = lambda name: F.lower(outer_trimmed(F.col(name)))
    people = billed.where("email is not null and first is not null and last is not null and country is not null").join(orders, "post_id", "left_semi").select(
        plain("email").alias("email"), plain("country").alias("country"), F.concat("first", "last").alias("name")
    ).distinct()
    people = people.withColumn("name", bare_letters("name")).where("name != ''").distinct().checkpoint()

    # Different names are compared once, however many e-mails bear them.
    names = people.select("country", "name").distinct()
    keyed = names.withColumn("key", F.explode(_one_left_out(F.col("name"))))
    near = keyed.alias("a").join(keyed.alias("b"), ["country", "key"]).where("a.name < b.name").select("country", F.col("a.name").alias("name"), F.col("b.name").alias("other")).distinct()
    near = near.where(F.levenshtein("name", "other", 1) == 1).withColumn("edits", F.lit(1))
    same = names.select("country", "name", F.col("name").alias("other"), F.lit(0).alias("edits"))
    left, right = people.withColumnRenamed("email", "one"), people.select("country", F.col("name").alias("other"), F.col("email").alias("two"))
    pairs = near.union(same).join(left, ["country", "name"]).join(right, ["country", "other"]).where("one != two").where("edits = 1 or one < two")
    return pairs.groupBy(F.least("one", "two").alias("email_a"), F.greatest("one", "two").alias("email_b")).agg(F.min("edits").alias("edits"))
