"""The six shop tables as DataFrames.

Orders, vendor sub-orders, refunds and products are rows of ``posts`` told
apart by ``post_type``; their attributes are key/value text rows in
``order_itemmeta`` (per order line), ``postmeta`` (per post) and ``usermeta``
(per user).  A shop may be installed with another table prefix, which also
prefixes the user capability key (``wp_capabilities`` for prefix ``wp_``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = ("posts", "order_items", "order_itemmeta", "postmeta", "users", "usermeta")

# Columns each table is read with, in the source's names and types.
SCHEMAS = {
    "posts": "ID bigint, post_author bigint, post_date timestamp_ntz, post_title string, "
    "post_status string, post_parent bigint, post_modified timestamp_ntz, post_type string",
    "order_items": "order_item_id bigint, order_item_name string, order_item_type string, order_id bigint",
    "order_itemmeta": "order_item_id bigint, meta_key string, meta_value string",
    "postmeta": "post_id bigint, meta_key string, meta_value string",
    "users": "ID bigint, user_login string, user_email string, user_registered timestamp_ntz, "
    "display_name string",
    "usermeta": "user_id bigint, meta_key string, meta_value string",
}

# What the database calls a table, after the prefix, where that differs.
DATABASE_NAMES = {"order_items": "woocommerce_order_items", "order_itemmeta": "woocommerce_order_itemmeta"}

# Record kinds in posts.
PRODUCT = "product"
ORDER = "shop_order"
VENDOR_ORDER = "shop_order_vendor"
REFUND = "shop_order_refund"
COMPLETED = "wc-completed"


@dataclass(frozen=True)
class Shop:
    """One shop's tables plus its table prefix."""

    posts: DataFrame
    order_items: DataFrame
    order_itemmeta: DataFrame
    postmeta: DataFrame
    users: DataFrame
    usermeta: DataFrame
    prefix: str = "wp_"

    @property
    def capabilities_key(self) -> str:
        """The usermeta key holding a user's role set for this installation."""
        return f"{self.prefix}capabilities"

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Shop":
        return replace(self, **tables)

    def with_prefix(self, prefix: str) -> "Shop":
        return replace(self, prefix=prefix)


def read_shop_parquet(spark: SparkSession, folder: str, prefix: str = "wp_") -> Shop:
    """Read ``<folder>/<table>.parquet`` for the six tables (lazy; pruned per query).

    The tables are read with their declared schemas, so no file footer is
    opened to infer them and a table missing a column fails at once.
    """
    folder = folder.rstrip("/")
    frames = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet") for name in TABLES}
    return Shop(prefix=prefix, **frames)


def jdbc_table_options(
    url: str,
    table: str,
    prefix: str = "wp_",
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    user: str | None = None,
    password: str | None = None,
) -> dict[str, str]:
    """Options for reading one shop table from the live database over JDBC.

    Large tables should be read in parallel ranges of an integer id column
    (``ID``, ``order_item_id``, ``post_id``, ``user_id``).
    """
    if table not in TABLES:
        raise ValueError(f"unknown shop table {table!r}")
    options = {"url": url, "dbtable": prefix + DATABASE_NAMES.get(table, table), "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    return options


def with_declared_types(frame: DataFrame, table: str) -> DataFrame:
    """The table's declared columns, cast to their declared types (dates become wall-clock times)."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# The integer column each table is split on when read over JDBC.
JDBC_PARTITION_COLUMNS = {
    "posts": "ID",
    "order_items": "order_item_id",
    "order_itemmeta": "order_item_id",
    "postmeta": "post_id",
    "users": "ID",
    "usermeta": "user_id",
}


def read_shop_jdbc(
    spark: SparkSession,
    url: str,
    bounds: dict[str, tuple[int, int]],
    num_partitions: int,
    prefix: str = "wp_",
    user: str | None = None,
    password: str | None = None,
) -> Shop:
    """Read the six tables from the shop database, each split into id ranges."""
    frames = {}
    for name in TABLES:
        low, high = bounds[name]
        options = jdbc_table_options(
            url, name, prefix, JDBC_PARTITION_COLUMNS[name], low, high, num_partitions,
            user=user, password=password,
        )
        frames[name] = with_declared_types(spark.read.format("jdbc").options(**options).load(), name)
    return Shop(prefix=prefix, **frames)
