"""Plain-SQL statement of what the lake snapshot returns: every table's full row count."""

SHOP_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, COUNT(*) AS rows FROM {table}"
    for table in ("posts", "order_items", "order_itemmeta", "postmeta", "users", "usermeta")
)
