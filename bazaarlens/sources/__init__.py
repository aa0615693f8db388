"""Where the shop tables come from: Parquet copies in the lake or the live database."""

from bazaarlens.sources.shop import (
    COMPLETED,
    ORDER,
    PRODUCT,
    REFUND,
    SCHEMAS,
    TABLES,
    VENDOR_ORDER,
    Shop,
    jdbc_table_options,
    read_shop_jdbc,
    read_shop_parquet,
)

__all__ = [
    "COMPLETED",
    "ORDER",
    "PRODUCT",
    "REFUND",
    "SCHEMAS",
    "TABLES",
    "VENDOR_ORDER",
    "Shop",
    "jdbc_table_options",
    "read_shop_jdbc",
    "read_shop_parquet",
]
