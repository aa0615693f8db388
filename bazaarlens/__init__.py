"""Sales reporting for multi-vendor web shops, built on Spark DataFrames.

The shop keeps orders, vendor sub-orders, refunds and products in one ``posts``
table and their business attributes as key/value text rows.  This package
rebuilds order lines from those attribute rows, nets refunds against sales,
splits revenue between vendor and store by commission and grosses refunds up
by each order's fee ratio, producing per-product, per-vendor and per-order
reports as typed DataFrames, display tables and CSV files.
"""

from bazaarlens.functions.dates import Period
from bazaarlens.sources.shop import Shop, read_shop_parquet
from bazaarlens.plans.reports import (
    REPORT_METHODS,
    report,
    report_basic_by_product,
    report_by_order,
    report_by_product,
    report_by_vendor,
)

__all__ = [
    "Period",
    "REPORT_METHODS",
    "Shop",
    "read_shop_parquet",
    "report",
    "report_basic_by_product",
    "report_by_order",
    "report_by_product",
    "report_by_vendor",
]
