"""Monthly payment runs: what each vendor is paid and where to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.sales import outer_trimmed
from bazaarlens.plans.reports import month_range
from bazaarlens.plans.settlements import vendor_settlements_monthly
from bazaarlens.session import shared_dir
from bazaarlens.sources.shop import Shop

CENTS = "decimal(38,2)"
PAYEE = "pv_paypal"


def vendor_balances(settlements: DataFrame, last_month: dt.date) -> DataFrame:
    """Carry debts forward: (vendor_id, month, settlement, opening_balance, payment, closing_balance).

    ``settlements`` has vendor_id, month and settlement.  Each vendor gets a row
    for every month from its first to ``last_month``.  What refunds leave owed to
    the shop is kept as a negative balance and set off against later months.
    """
    owed = settlements.groupBy("vendor_id", "month").agg(F.coalesce(F.sum(F.col("settlement").cast(CENTS)), F.lit(0)).cast(CENTS).alias("settlement"))
    months = F.sequence(F.min("month"), F.lit(last_month), F.expr("interval 1 month"))
    every = owed.groupBy("vendor_id").agg(months.alias("months")).select("vendor_id", F.explode("months").alias("month"))
    rows = every.join(owed, ["vendor_id", "month"], "left").fillna(0, ["settlement"])
    # The balance is what the running sum lacks to its highest point so far, as
    # everything above that was paid out.
    so_far = Window.partitionBy("vendor_id").orderBy("month")
    running = rows.withColumn("total", F.sum("settlement").over(so_far))
    closing = (F.col("total") - F.greatest(F.max("total").over(so_far), F.lit(0))).cast(CENTS)
    closed = running.withColumn("closing_balance", closing)
    opened = closed.withColumn("opening_balance", F.coalesce(F.lag("closing_balance").over(so_far), F.lit(0)).cast(CENTS))
    payment = (F.col("opening_balance") + F.col("settlement") - F.col("closing_balance")).cast(CENTS)
    return opened.select("vendor_id", "month", F.col("settlement").cast(CENTS).alias("settlement"), "opening_balance", payment.alias("payment"), "closing_balance")


def vendor_payment_runs(shop: Shop, out_dir: str, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Every vendor's monthly payment and balance; writes the payment lists of these months.

    ``out_dir/payments`` lists what to pay and where to, ``out_dir/without_address``
    the payments due to vendors without a payment address.  Each month's list ends
    with a total (the row without a vendor), also when it is empty, so that a rerun
    always replaces the whole list and nobody is paid twice.
    """
    first, last = month_range(first_month, last_month)
    shared_dir(shop.posts.sparkSession)
    address = outer_trimmed(F.col("meta_value"))
    payees = shop.usermeta.where(F.col("meta_key") == PAYEE).groupBy(F.col("user_id").alias("vendor_id")).agg(F.min(address).alias("pay_to"))
    runs = vendor_balances(vendor_settlements_monthly(shop, first, last), last).join(payees, "vendor_id", "left").select(
        "vendor_id", "month", "settlement", "opening_balance", "payment", "closing_balance", "pay_to"
    ).checkpoint()
    months = shop.posts.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    _write_lists(runs, months, F.col("pay_to").isNotNull(), f"{out_dir.rstrip('/')}/payments")
    _write_lists(runs, months, F.col("pay_to").isNull(), f"{out_dir.rstrip('/')}/without_address")
    return runs


def _write_lists(runs: DataFrame, months: DataFrame, listed: Column, target: str) -> None:
    due = runs.where((F.col("payment") > 0) & listed).select("month", "vendor_id", "payment", "pay_to")
    sums = due.groupBy("month").agg(F.sum("payment").alias("payment"))
    totals = months.join(sums, "month", "left").select(
        "month", F.lit(None).cast("bigint").alias("vendor_id"), F.coalesce("payment", F.lit(0)).cast(CENTS).alias("payment"), F.lit(None).cast("string").alias("pay_to")
    )
    due.union(totals).repartition("month").sortWithinPartitions("month", F.asc_nulls_last("vendor_id")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("month").parquet(target)
