"""Runnable jobs: one function per report, building block, export and data check.

Every job takes a SparkSession and the folder holding the six shop tables as
Parquet (``<folder>/<table>.parquet``), plus its own parameters, and returns a
DataFrame.  Jobs that write files take an output folder; when it is left out
they write to a new folder under the cluster's shared work folder
(``spark.checkpoint.dir``).

Report periods default to the calendar year 2023 (``STANDARD_START`` to
``STANDARD_END``), the period the job suite is run for; pass ``start``/``end``
for any other period.  Jobs restricted to one vendor default to vendor 2.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.functions.dates import Period
from bazaarlens.operators import dims, lines, measures, quality
from bazaarlens.operators.eav import expand_counts
from bazaarlens.plans import display as disp
from bazaarlens.plans import export as exp
from bazaarlens.plans import line_facts as facts
from bazaarlens.plans import claims, customers, patterns, payments, reports, settlements
from bazaarlens.session import fresh_dir, path_exists
from bazaarlens.sources.shop import read_shop_parquet
from bazaarlens.sources.snapshot import refresh_shop_tables, snapshot_shop_tables
from bazaarlens.streaming.refund_alerts import refund_alerts_stream as run_refund_alerts
from bazaarlens.streaming.vendor_stream import vendor_sales_stream as run_vendor_stream

STANDARD_START = "2023-01-01"
STANDARD_END = "2023-12-31"
STANDARD_VENDOR = 2
FIRST_MONTH = "2021-01"
LAST_MONTH = "2025-12"


def _period(start, end) -> Period:
    return Period.of(start, end)


# --- parent orders ----------------------------------------------------------------


def completed_orders_in_range(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Completed shop orders dated in the period (end day inclusive up to the next midnight)."""
    return lines.completed_orders(read_shop_parquet(spark, source), _period(start, end))


def all_completed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Completed shop orders of the whole history, undated ones included."""
    return lines.completed_orders(read_shop_parquet(spark, source), Period())


# --- lines ---------------------------------------------------------------------------


def order_item_scan(spark: SparkSession, source: str) -> DataFrame:
    """The four line attribute rows with their item's owning order, sub-order or refund post."""
    return lines.order_item_scan(read_shop_parquet(spark, source))


def sale_lines_wide(spark: SparkSession, source: str) -> DataFrame:
    """Vendor sub-order lines: product, quantity, line total and commission per item."""
    return lines.sale_lines_wide(read_shop_parquet(spark, source))


def refund_lines_wide(spark: SparkSession, source: str) -> DataFrame:
    """Refund lines: product, refunded quantity and total per item, with the refunded order."""
    return lines.refund_lines_wide(read_shop_parquet(spark, source))


def sale_lines_distinct(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Distinct sale lines of completed parent orders in the period."""
    return lines.sale_lines_distinct(read_shop_parquet(spark, source), _period(start, end))


def refund_lines_distinct(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Distinct refund lines whose original order is completed and in the period."""
    return lines.refund_lines_distinct(read_shop_parquet(spark, source), _period(start, end))


def order_lines_wide(spark: SparkSession, source: str) -> DataFrame:
    """Product lines of the customer orders: product and line total per item."""
    return lines.order_lines_wide(read_shop_parquet(spark, source))


def refund_lines_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Refund line totals with the refunded order."""
    return lines.refund_lines_by_order(read_shop_parquet(spark, source))


def order_attributes_wide(spark: SparkSession, source: str) -> DataFrame:
    """Payment method, billing names, customer name and order total text per post."""
    return reports.order_attributes_wide(read_shop_parquet(spark, source))


# --- dimensions -----------------------------------------------------------------------


def vendor_dim(spark: SparkSession, source: str) -> DataFrame:
    """Users whose role text mentions vendor, with their display names."""
    return dims.vendor_dim(read_shop_parquet(spark, source))


def vendor_dim_one(spark: SparkSession, source: str, vendor=STANDARD_VENDOR) -> DataFrame:
    """The vendor dimension restricted to one vendor, as the report's vendor filter applies it."""
    return dims.vendor_dim(read_shop_parquet(spark, source), vendor)


def vendor_dim_prefixed(spark: SparkSession, source: str, prefix: str = "wp_2_") -> DataFrame:
    """The vendor dimension of a shop installed with another table prefix."""
    return dims.vendor_dim(read_shop_parquet(spark, source, prefix=prefix))


def vendor_filter_choices(spark: SparkSession, source: str) -> DataFrame:
    """Vendors offered in the report's vendor picker: users holding exactly the vendor role."""
    return dims.vendor_filter_choices(read_shop_parquet(spark, source))


def product_dim(spark: SparkSession, source: str) -> DataFrame:
    """Product name, SKU and owning vendor of every product owned by a vendor."""
    return dims.product_dim(read_shop_parquet(spark, source))


# --- product measures -----------------------------------------------------------------


def _product_sums(shop, start, end, kinds=(lines.SALE, lines.REFUND_LINE)) -> DataFrame:
    parents = lines.completed_orders(shop, _period(start, end)).select("post_id")
    return measures.product_line_sums(lines.distinct_lines(shop, parents, kinds))


def product_sale_sums(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per product: quantity, line total and commission over distinct sale lines."""
    shop = read_shop_parquet(spark, source)
    return measures.sale_sums(_product_sums(shop, start, end, (lines.SALE,)))


def product_refund_sums(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per product: refunded quantity and total over distinct refund lines."""
    shop = read_shop_parquet(spark, source)
    return measures.refund_sums(_product_sums(shop, start, end, (lines.REFUND_LINE,)))


def product_sale_refund_union(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Sale and refund sums per product stacked with zeros for the other side, no repeats."""
    return measures.sale_refund_union(_product_sums(read_shop_parquet(spark, source), start, end))


def product_netting(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per product: sold, refunded and resulting quantities and totals, with the owner."""
    shop = read_shop_parquet(spark, source)
    return measures.product_netting(_product_sums(shop, start, end), dims.product_owner(shop))


def commission_split(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per product: unit commission and the vendor / store split of the net total."""
    shop = read_shop_parquet(spark, source)
    return measures.commission_split(_product_sums(shop, start, end), dims.product_owner(shop))


# --- order measures -------------------------------------------------------------------


def order_product_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per customer order: the sum of its product line totals."""
    return lines.order_product_totals(read_shop_parquet(spark, source))


def order_refund_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per refunded order: the sum of its refund line totals over all its refunds."""
    return lines.order_refund_totals(read_shop_parquet(spark, source))


def order_fee_ratio(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per reported order: order total, product total, fee and the rounded fee ratio."""
    rows = reports.order_rows(read_shop_parquet(spark, source), _period(start, end))
    return expand_counts(rows.select("post_id", "order_total", "product_total", "fee", "fee_ratio", "weight"))


def order_refund_grossup(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per reported order: refunds grossed up by the fee ratio and the net sale."""
    rows = reports.order_rows(read_shop_parquet(spark, source), _period(start, end))
    return expand_counts(rows.select("post_id", "refund_grossed", "net_sale", "weight"))


# --- reports -------------------------------------------------------------------------------


def report_by_product(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None) -> DataFrame:
    """Per-product sales, refunds, net totals and vendor/store payout split."""
    return reports.report_by_product(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_by_product_vendor(
    spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=STANDARD_VENDOR
) -> DataFrame:
    """The product report with the vendor filter set."""
    return reports.report_by_product(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_by_product_all_time(spark: SparkSession, source: str) -> DataFrame:
    """The product report over the whole history, no date predicate."""
    return reports.report_by_product(read_shop_parquet(spark, source), Period())


def report_basic_by_product(
    spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None
) -> DataFrame:
    """The default report: net quantity sold per product."""
    return reports.report_basic_by_product(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_basic_by_product_vendor(
    spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=STANDARD_VENDOR
) -> DataFrame:
    """The default quantity report for one vendor."""
    return reports.report_basic_by_product(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_by_vendor(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None) -> DataFrame:
    """Per-vendor totals of sales, refunds, net sales and payouts."""
    return reports.report_by_vendor(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_by_vendor_one(
    spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=STANDARD_VENDOR
) -> DataFrame:
    """The vendor report restricted to one vendor."""
    return reports.report_by_vendor(read_shop_parquet(spark, source), _period(start, end), vendor)


def report_by_order(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Per completed order: customer, payment, totals, fee, grossed-up refunds, net sale."""
    return reports.report_by_order(read_shop_parquet(spark, source), _period(start, end))


def report_by_order_all_time(spark: SparkSession, source: str) -> DataFrame:
    """The order report over every completed order of the history."""
    return reports.report_by_order(read_shop_parquet(spark, source), Period())


def report_by_payment_method(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Orders, totals, fees, refunds and net sales per payment method."""
    return reports.report_by_payment_method(read_shop_parquet(spark, source), _period(start, end))


def order_vendor_reconciliation(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Why the order report and the product report disagree, per order."""
    return settlements.order_vendor_reconciliation(read_shop_parquet(spark, source), _period(start, end))


def vendor_settlements_monthly(spark: SparkSession, source: str, first_month=FIRST_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """What to pay each vendor every month, corrected for refunds of earlier months' orders."""
    return settlements.vendor_settlements_monthly(read_shop_parquet(spark, source), first_month, last_month)


def vendor_payment_runs(spark: SparkSession, source: str, out_dir: str | None = None, first_month=FIRST_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """What each vendor is paid every month and where to, with debts carried forward; writes the payment lists."""
    out_dir = out_dir or fresh_dir(spark, "payment-runs")
    return payments.vendor_payment_runs(read_shop_parquet(spark, source), out_dir, first_month, last_month)


def missing_commission_claims(spark: SparkSession, source: str) -> DataFrame:
    """Vendor lines stored without a usable commission, with the amount owed at the rate in force."""
    return claims.missing_commission_claims(read_shop_parquet(spark, source))


def refund_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Money paid back against refunded lines, per refunded order."""
    return claims.refund_reconciliation(read_shop_parquet(spark, source))


def sales_subtotals(spark: SparkSession, source: str, first_month=FIRST_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """Sales by month, vendor and payment method with every subtotal."""
    return patterns.sales_subtotals(read_shop_parquet(spark, source), first_month, last_month)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Sets of products that customers often buy in one order."""
    return patterns.products_bought_together(read_shop_parquet(spark, source))


def vendor_sales_breaks(spark: SparkSession, source: str, start="2021-01-01", end="2025-12-31") -> DataFrame:
    """Days on which a vendor's level of daily orders changed lastingly."""
    return patterns.vendor_sales_breaks(read_shop_parquet(spark, source), start, end)


def customer_retention_monthly(spark: SparkSession, source: str) -> DataFrame:
    """How many customers of each first-order month come back in later months."""
    return customers.customer_retention_monthly(read_shop_parquet(spark, source))


def vendor_customer_kpis(spark: SparkSession, source: str, summary_dir: str | None = None) -> DataFrame:
    """Customers and typical order values per vendor for months, quarters, years and all time."""
    return customers.vendor_customer_kpis(read_shop_parquet(spark, source), summary_dir or fresh_dir(spark, "vendor-months"))


def customer_spelling_matches(spark: SparkSession, source: str) -> DataFrame:
    """Billing e-mails that probably belong to one customer."""
    return customers.customer_spelling_matches(read_shop_parquet(spark, source))


def report_by_product_monthly(
    spark: SparkSession, source: str, first_month=FIRST_MONTH, last_month=LAST_MONTH
) -> DataFrame:
    """The product report of every calendar month, in one run."""
    return reports.report_by_product_monthly(read_shop_parquet(spark, source), first_month, last_month)


def report_by_vendor_monthly(
    spark: SparkSession, source: str, first_month=FIRST_MONTH, last_month=LAST_MONTH
) -> DataFrame:
    """Monthly vendor statements: the vendor report of every calendar month, in one run."""
    return reports.report_by_vendor_monthly(read_shop_parquet(spark, source), first_month, last_month)


def report_dispatch(
    spark: SparkSession,
    source: str,
    method: str | None = None,
    start=None,
    end=None,
    vendor=None,
    today: dt.date | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Pick one of the four reports by name (default ``basic_by_product``).

    The period runs from the first of the current month to today unless given.
    With ``table_dir`` (a persisted line table) the product and vendor reports
    read their lines from it.
    """
    table = facts.read_line_facts(spark, table_dir) if table_dir else None
    return reports.report(read_shop_parquet(spark, source), method, start, end, vendor, today, line_table=table)


def default_report(spark: SparkSession, source: str) -> DataFrame:
    """The report picked when no method is named, over the standard period."""
    return report_dispatch(spark, source, start=STANDARD_START, end=STANDARD_END)


# --- display and export ---------------------------------------------------------------


def display_by_product(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None) -> DataFrame:
    """The product report with the shop's labels and dollar text."""
    return disp.display_by_product(report_by_product(spark, source, start, end, vendor))


def display_basic_by_product(
    spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None
) -> DataFrame:
    """The default report as the shop shows it."""
    return disp.display_basic_by_product(report_basic_by_product(spark, source, start, end, vendor))


def display_by_vendor(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END, vendor=None) -> DataFrame:
    """The vendor report with the shop's labels and dollar text."""
    return disp.display_by_vendor(report_by_vendor(spark, source, start, end, vendor))


def display_by_order(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """The order report with the shop's labels and dollar text."""
    return disp.display_by_order(report_by_order(spark, source, start, end))


def export_report_csv(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    method: str | None = None,
    start=None,
    end=None,
    vendor=None,
) -> DataFrame:
    """Write a report's display rows as 'Export <method> <start> to <end>.csv'; the current month so far unless given dates."""
    out_dir = out_dir or fresh_dir(spark, "exports")
    return exp.export_report_csv(read_shop_parquet(spark, source), out_dir, method, start, end, vendor)


def default_report_csv(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """The CSV file of the report picked when no method is named, over the standard period."""
    return export_report_csv(spark, source, out_dir, start=STANDARD_START, end=STANDARD_END)


def vendor_statements_export(
    spark: SparkSession, source: str, out_dir: str | None = None, start=STANDARD_START, end=STANDARD_END
) -> DataFrame:
    """One labelled product-report CSV per vendor for the period."""
    out_dir = out_dir or fresh_dir(spark, "vendor-statements")
    return exp.vendor_statements_export(read_shop_parquet(spark, source), _period(start, end), out_dir)


def vendor_statements_refresh(spark: SparkSession, source: str, out_dir: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Rewrite only the statements of vendors whose lines changed since the last export to ``out_dir``."""
    return exp.vendor_statements_refresh(read_shop_parquet(spark, source), _period(start, end), out_dir)


# --- data checks -------------------------------------------------------------------------


def meta_number_parse(spark: SparkSession, source: str) -> DataFrame:
    """Number-valued item attributes with the number read from their text."""
    return quality.meta_number_parse(read_shop_parquet(spark, source))


def money_text_format(spark: SparkSession, source: str) -> DataFrame:
    """Stored order totals as dollar text."""
    return quality.money_text_format(read_shop_parquet(spark, source))


def eav_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Attribute keys stored more than once for one entity."""
    return quality.eav_duplicate_keys(read_shop_parquet(spark, source))


def unparsable_meta_values(spark: SparkSession, source: str, review_dir: str | None = None) -> DataFrame:
    """Number-valued attributes whose text is not a clean number, kept aside for review in a folder of their own."""
    rows = quality.unparsable_meta_values(read_shop_parquet(spark, source))
    target = f"{review_dir.rstrip('/')}/unparsable-{exp.run_version()}" if review_dir else fresh_dir(spark, "unparsable")
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def orphan_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Order items whose order post no longer exists."""
    return quality.orphan_order_items(read_shop_parquet(spark, source))


def report_excluded_sales(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Sale lines the product report drops: product gone or owner not a vendor."""
    return quality.report_excluded_sales(read_shop_parquet(spark, source), _period(start, end))


def report_excluded_orders(spark: SparkSession, source: str, start=STANDARD_START, end=STANDARD_END) -> DataFrame:
    """Completed orders of the period missing from the order report."""
    return quality.report_excluded_orders(read_shop_parquet(spark, source), _period(start, end))


def vendor_role_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Users whose report role test and picker role test disagree."""
    return dims.vendor_role_mismatch(read_shop_parquet(spark, source))


def late_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Refunds dated in a later month than their completed order."""
    return quality.late_refunds(read_shop_parquet(spark, source))


def shop_data_quality_report(
    spark: SparkSession, source: str, review_dir: str | None = None, start=STANDARD_START, end=STANDARD_END
) -> DataFrame:
    """Every data check's offending row count; the rows are written for review."""
    review_dir = review_dir or fresh_dir(spark, "quality-review")
    return quality.shop_data_quality_report(read_shop_parquet(spark, source), _period(start, end), review_dir)


# --- lake tables ---------------------------------------------------------------------------


def shop_tables_snapshot(spark: SparkSession, source: str, lake_dir: str | None = None) -> DataFrame:
    """Copy the six shop tables into the lake, checking row counts."""
    lake_dir = lake_dir or fresh_dir(spark, "shop-lake")
    return snapshot_shop_tables(read_shop_parquet(spark, source), lake_dir)


def shop_tables_refresh(spark: SparkSession, source: str, lake_dir: str) -> DataFrame:
    """Bring an earlier lake copy up to date and list the changed entities."""
    return refresh_shop_tables(read_shop_parquet(spark, source), lake_dir)


def line_facts_build(spark: SparkSession, source: str, table_dir: str | None = None) -> DataFrame:
    """Persist all distinct sale and refund lines by order month."""
    table_dir = table_dir or fresh_dir(spark, "line-facts")
    return facts.build_line_facts(read_shop_parquet(spark, source), table_dir)


def line_facts_refresh(spark: SparkSession, source: str, table_dir: str) -> DataFrame:
    """Bring a persisted line table up to date, rewriting only the months that changed."""
    table, _ = facts.refresh_line_facts(read_shop_parquet(spark, source), table_dir)
    return table


def report_by_product_from_line_facts(
    spark: SparkSession, source: str, table_dir: str | None = None, start=STANDARD_START, end=STANDARD_END
) -> DataFrame:
    """The product report read from the persisted line table (built first if no folder is given)."""
    shop = read_shop_parquet(spark, source)
    table = facts.read_line_facts(spark, table_dir) if table_dir else line_facts_build(spark, source)
    return facts.report_by_product_from_facts(shop, table, _period(start, end))


def report_by_vendor_monthly_from_line_facts(
    spark: SparkSession, source: str, table_dir: str | None = None, first_month=FIRST_MONTH, last_month=LAST_MONTH
) -> DataFrame:
    """Monthly vendor statements read from the persisted line table (built first if no folder is given)."""
    shop = read_shop_parquet(spark, source)
    table = facts.read_line_facts(spark, table_dir) if table_dir else line_facts_build(spark, source)
    return facts.report_by_vendor_monthly_from_facts(shop, table, first_month, last_month)


# --- streaming -----------------------------------------------------------------------------


def vendor_sales_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """The all-time vendor report kept current while item attribute rows stream in."""
    state_dir = state_dir or fresh_dir(spark, "vendor-stream")
    folder, pattern = _incoming(spark, source, "order_itemmeta")
    return run_vendor_stream(read_shop_parquet(spark, source), folder, state_dir, file_pattern=pattern)


def refund_alerts_stream(spark: SparkSession, source: str, state_dir: str | None = None, hours: float = 48) -> DataFrame:
    """Refunds made unusually soon after their order, found while posts stream in."""
    folder, pattern = _incoming(spark, source, "posts")
    return run_refund_alerts(spark, folder, state_dir or fresh_dir(spark, "refund-alerts"), hours, file_pattern=pattern)


def _incoming(spark: SparkSession, source: str, table: str) -> tuple[str, str | None]:
    """Where a stream finds a table's files: the folder, and their name if other tables lie there too."""
    folder = f"{source.rstrip('/')}/{table}.parquet"
    return (folder, None) if path_exists(spark, folder, folder=True) else (source, f"{table}.parquet")
