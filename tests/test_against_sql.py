"""Every job with a plain-SQL statement of its result, compared on the test tables.

The statements compute the reports the direct way (one self-join per attribute
key, UNION of sale and refund sums) in DuckDB; the jobs use the one-pass
Spark plan.  Rows are compared as multisets.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck

from bazaarlens import jobs
from bazaarlens.operators import sql as line_sql
from bazaarlens.plans import sql as report_sql
from bazaarlens.sources import sql as source_sql

CASES = [
    (jobs.completed_orders_in_range, line_sql.COMPLETED_ORDERS_IN_RANGE_SQL),
    (jobs.all_completed_orders, line_sql.ALL_COMPLETED_ORDERS_SQL),
    (jobs.order_item_scan, line_sql.ORDER_ITEM_SCAN_SQL),
    (jobs.sale_lines_wide, line_sql.SALE_LINES_WIDE_SQL),
    (jobs.refund_lines_wide, line_sql.REFUND_LINES_WIDE_SQL),
    (jobs.sale_lines_distinct, line_sql.SALE_LINES_DISTINCT_SQL),
    (jobs.refund_lines_distinct, line_sql.REFUND_LINES_DISTINCT_SQL),
    (jobs.order_lines_wide, line_sql.ORDER_LINES_WIDE_SQL),
    (jobs.refund_lines_by_order, line_sql.REFUND_LINES_BY_ORDER_SQL),
    (jobs.order_attributes_wide, line_sql.ORDER_ATTRIBUTES_WIDE_SQL),
    (jobs.vendor_dim, line_sql.VENDOR_DIM_SQL),
    (jobs.vendor_dim_one, line_sql.VENDOR_DIM_ONE_SQL),
    (jobs.vendor_dim_prefixed, line_sql.VENDOR_DIM_PREFIXED_SQL),
    (jobs.vendor_filter_choices, line_sql.VENDOR_FILTER_CHOICES_SQL),
    (jobs.product_dim, line_sql.PRODUCT_DIM_SQL),
    (jobs.product_sale_sums, line_sql.PRODUCT_SALE_SUMS_SQL),
    (jobs.product_refund_sums, line_sql.PRODUCT_REFUND_SUMS_SQL),
    (jobs.product_sale_refund_union, line_sql.PRODUCT_SALE_REFUND_UNION_SQL),
    (jobs.product_netting, line_sql.PRODUCT_NETTING_SQL),
    (jobs.commission_split, line_sql.COMMISSION_SPLIT_SQL),
    (jobs.order_product_totals, line_sql.ORDER_PRODUCT_TOTALS_SQL),
    (jobs.order_refund_totals, line_sql.ORDER_REFUND_TOTALS_SQL),
    (jobs.order_fee_ratio, report_sql.ORDER_FEE_RATIO_SQL),
    (jobs.order_refund_grossup, report_sql.ORDER_REFUND_GROSSUP_SQL),
    (jobs.meta_number_parse, line_sql.META_NUMBER_PARSE_SQL),
    (jobs.money_text_format, line_sql.MONEY_TEXT_FORMAT_SQL),
    (jobs.eav_duplicate_keys, line_sql.EAV_DUPLICATE_KEYS_SQL),
    (jobs.unparsable_meta_values, line_sql.UNPARSABLE_META_VALUES_SQL),
    (jobs.orphan_order_items, line_sql.ORPHAN_ORDER_ITEMS_SQL),
    (jobs.report_excluded_sales, line_sql.REPORT_EXCLUDED_SALES_SQL),
    (jobs.report_excluded_orders, line_sql.REPORT_EXCLUDED_ORDERS_SQL),
    (jobs.vendor_role_mismatch, line_sql.VENDOR_ROLE_MISMATCH_SQL),
    (jobs.late_refunds, line_sql.LATE_REFUNDS_SQL),
    (jobs.shop_data_quality_report, line_sql.SHOP_DATA_QUALITY_REPORT_SQL),
    (jobs.report_by_product, report_sql.REPORT_BY_PRODUCT_SQL),
    (jobs.report_by_product_vendor, report_sql.REPORT_BY_PRODUCT_VENDOR_SQL),
    (jobs.report_by_product_all_time, report_sql.REPORT_BY_PRODUCT_ALL_TIME_SQL),
    (jobs.report_by_product_monthly, report_sql.REPORT_BY_PRODUCT_MONTHLY_SQL),
    (jobs.report_basic_by_product, report_sql.REPORT_BASIC_BY_PRODUCT_SQL),
    (jobs.report_basic_by_product_vendor, report_sql.REPORT_BASIC_BY_PRODUCT_VENDOR_SQL),
    (jobs.report_by_vendor, report_sql.REPORT_BY_VENDOR_SQL),
    (jobs.report_by_vendor_one, report_sql.REPORT_BY_VENDOR_ONE_SQL),
    (jobs.report_by_vendor_monthly, report_sql.REPORT_BY_VENDOR_MONTHLY_SQL),
    (jobs.report_by_order, report_sql.REPORT_BY_ORDER_SQL),
    (jobs.report_by_order_all_time, report_sql.REPORT_BY_ORDER_ALL_TIME_SQL),
    (jobs.default_report, report_sql.REPORT_BASIC_BY_PRODUCT_SQL),
    (jobs.display_by_product, report_sql.DISPLAY_BY_PRODUCT_SQL),
    (jobs.display_basic_by_product, report_sql.DISPLAY_BASIC_BY_PRODUCT_SQL),
    (jobs.display_by_vendor, report_sql.DISPLAY_BY_VENDOR_SQL),
    (jobs.display_by_order, report_sql.DISPLAY_BY_ORDER_SQL),
    (jobs.report_by_product_from_line_facts, report_sql.REPORT_BY_PRODUCT_SQL),
    (jobs.report_by_vendor_monthly_from_line_facts, report_sql.REPORT_BY_VENDOR_MONTHLY_SQL),
    (jobs.line_facts_build, report_sql.LINE_FACTS_SQL),
    (jobs.shop_tables_snapshot, source_sql.SHOP_TABLE_COUNTS_SQL),
    (jobs.default_report_csv, report_sql.EXPORT_REPORT_CSV_SQL),
    (jobs.vendor_statements_export, report_sql.VENDOR_STATEMENT_ROWS_SQL),
    (jobs.report_by_payment_method, report_sql.REPORT_BY_PAYMENT_METHOD_SQL),
    (jobs.order_vendor_reconciliation, report_sql.ORDER_VENDOR_RECONCILIATION_SQL),
    (jobs.vendor_settlements_monthly, report_sql.VENDOR_SETTLEMENTS_MONTHLY_SQL),
]

# The reports, also run on the table copy with NULLs, repeated rows and repeated keys.
ODD_CASES = {
    jobs.sale_lines_wide, jobs.order_attributes_wide, jobs.report_by_product, jobs.report_by_vendor,
    jobs.report_by_order, jobs.report_by_product_monthly, jobs.report_by_vendor_monthly,
    jobs.shop_data_quality_report, jobs.display_by_product, jobs.display_by_order,
    jobs.report_by_vendor_monthly_from_line_facts, jobs.line_facts_build,
    jobs.report_by_payment_method, jobs.order_vendor_reconciliation, jobs.vendor_settlements_monthly,
}


@pytest.fixture(scope="module")
def small_sql(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_sql(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small_tables(spark, small_dir, small_sql, job, sql):
    assert_same_rows(job(spark, small_dir), small_sql, sql)


@pytest.mark.parametrize(
    "job,sql", [c for c in CASES if c[0] in ODD_CASES], ids=[j.__name__ for j, _ in CASES if j in ODD_CASES]
)
def test_odd_tables(spark, odd_dir, odd_sql, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_sql, sql)
