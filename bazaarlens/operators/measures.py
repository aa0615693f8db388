"""Per-product and per-order measures.

Product measures come from distinct sale and refund lines.  The shop's
database sums sales and refunds separately, stacks the two results with zeros
for the other side and sums again per product.  Here both sides are summed in
one conditional aggregate, which gives the same numbers (two stacked rows are
equal only when all their measures are zero, which cannot change a sum) with
one shuffle instead of four.

Refunds are stored as negative amounts and subtracted as absolute values.  The
unit commission comes from the sale side only: commission sum / quantity sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.numbers import NUMBER, num, round2, to_double
from bazaarlens.operators.lines import REFUND_LINE, SALE


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def product_line_sums(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact sums per product text (and ``by`` columns) over distinct lines.

    Columns: [by...], product_id (text), sale_rows, refund_rows, qty_sum,
    total_sum, commission_sum (sale side), qty_refunded, total_refunded
    (refund side, signed).  Sums skip NULLs and are NULL without a non-NULL value.
    """
    return lines.groupBy(*by, "product_id").agg(
        F.count(F.when(_is(SALE), F.lit(1))).alias("sale_rows"),
        F.count(F.when(_is(REFUND_LINE), F.lit(1))).alias("refund_rows"),
        F.sum(F.when(_is(SALE), num("qty"))).cast(NUMBER).alias("qty_sum"),
        F.sum(F.when(_is(SALE), num("total"))).cast(NUMBER).alias("total_sum"),
        F.sum(F.when(_is(SALE), num("commission"))).cast(NUMBER).alias("commission_sum"),
        F.sum(F.when(_is(REFUND_LINE), num("qty"))).cast(NUMBER).alias("qty_refunded"),
        F.sum(F.when(_is(REFUND_LINE), num("total"))).cast(NUMBER).alias("total_refunded"),
    )


def sale_sums(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("sale_rows") > 0).select("product_id", "qty_sum", "total_sum", "commission_sum")


def refund_sums(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("refund_rows") > 0).select("product_id", "qty_refunded", "total_refunded")


def sale_refund_union(sums: DataFrame) -> DataFrame:
    """Sale and refund sums as stacked rows with zeros for the other side, no repeats.

    Both rows of a product come from the same aggregate row, so repeats are
    removed inside that row without another shuffle.
    """
    zero = F.lit(0).cast(NUMBER)
    sale = F.when(
        F.col("sale_rows") > 0,
        F.struct(
            F.col("qty_sum").alias("product_qty"),
            F.col("total_sum").alias("product_total"),
            zero.alias("product_qty_refunded"),
            zero.alias("product_total_refunded"),
            F.col("commission_sum").alias("product_commission"),
        ),
    )
    refund = F.when(
        F.col("refund_rows") > 0,
        F.struct(
            zero.alias("product_qty"),
            zero.alias("product_total"),
            F.col("qty_refunded").alias("product_qty_refunded"),
            F.col("total_refunded").alias("product_total_refunded"),
            zero.alias("product_commission"),
        ),
    )
    rows = F.array_distinct(F.array_compact(F.array(sale, refund)))
    return sums.select("product_id", F.inline(rows))


def netted(sums: DataFrame) -> dict[str, Column]:
    """Sold, refunded and resulting quantities and totals, exact and unrounded.

    A product with rows of only one kind gets 0 (not NULL) for the other kind
    when the stacked rows are summed, hence the coalesce on the other side.
    """
    has_sale = F.col("sale_rows") > 0
    has_refund = F.col("refund_rows") > 0
    zero = F.lit(0).cast(NUMBER)

    def side(value: str, present: Column, other: Column) -> Column:
        v = F.when(present, F.col(value))
        return F.when(other, F.coalesce(v, zero)).otherwise(v)

    q_sold = side("qty_sum", has_sale, has_refund)
    t_sold = side("total_sum", has_sale, has_refund)
    q_ref = side("qty_refunded", has_refund, has_sale)
    t_ref = side("total_refunded", has_refund, has_sale)
    return {
        "quantity_sold": q_sold,
        "quantity_refunded": q_ref,
        "resulting_quantity": q_sold - F.abs(q_ref),
        "total_sold": t_sold,
        "total_refunded": F.abs(t_ref),
        "resulting_total": t_sold - F.abs(t_ref),
    }


def unit_commission() -> Column:
    """Sale-side commission per unit; NULL without sale rows, NULL or zero quantity."""
    sold = F.when(F.col("sale_rows") > 0, to_double("qty_sum"))
    commission = F.when(F.col("sale_rows") > 0, to_double("commission_sum"))
    return F.try_divide(commission, sold)


SUM_COLUMNS = ("sale_rows", "refund_rows", "qty_sum", "total_sum", "commission_sum", "qty_refunded", "total_refunded")


def product_netting(sums: DataFrame, owners: DataFrame, keep_sums: bool = False) -> DataFrame:
    """Netted measures per product text whose integer value is a product post.

    ``owners`` is (product_id bigint, vendor_id).  With ``keep_sums`` the raw
    sums stay as extra columns (the commission split needs the sale side).
    """
    m = netted(sums)
    owners = owners.withColumnRenamed("product_id", "product_key")
    joined = sums.join(owners, F.col("product_id").try_cast("bigint") == F.col("product_key"))
    extra = list(SUM_COLUMNS) if keep_sums else []
    return joined.select(
        "product_id",
        "vendor_id",
        *[m[name].cast(NUMBER).alias(name) for name in m],
        *extra,
    )


def commission_split(sums: DataFrame, owners: DataFrame) -> DataFrame:
    """Unit commission and the split of the net total into vendor and store payout."""
    netting = product_netting(sums, owners, keep_sums=True)
    u = unit_commission()
    vendor = u * to_double("resulting_quantity")
    return netting.select(
        "product_id",
        u.alias("unit_commission"),
        vendor.alias("vendor_payout"),
        (to_double("resulting_total") - vendor).alias("store_payout"),
    )


# --- order measures -----------------------------------------------------


def order_money(order_total_text: str = "order_total_text") -> dict[str, Column]:
    """Order report measures from the order total text and the joined sums.

    Expects columns ``product_total`` (exact, or NULL) and ``refund_sum`` (the
    order's refund line total, exact and signed, or NULL).  The refund is only
    taken when the order has a product total; it is grossed up by the fee ratio
    rounded to two places, as the shop's report does.
    """
    order_total = num(order_total_text)
    product_total = F.col("product_total")
    fee = order_total - product_total
    ratio = round2(F.try_divide(to_double(order_total), to_double(product_total)))
    refund = F.when(product_total.isNotNull(), F.col("refund_sum"))
    refund_grossed = F.abs(to_double(F.coalesce(refund, F.lit(0).cast(NUMBER)))) * ratio
    net_sale = to_double(order_total) - refund_grossed
    return {
        "order_total": to_double(order_total),
        "product_total": to_double(product_total),
        "fee": to_double(fee),
        "fee_ratio": ratio,
        "refund_grossed": refund_grossed,
        "net_sale": net_sale,
    }
