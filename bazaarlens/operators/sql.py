"""Plain-SQL statements of what the line, dimension, measure and data-check jobs return.

Each constant is a self-contained query over the six shop tables (registered as
views under their own names) for the jobs' standard parameters: period
2023-01-01 to 2023-12-31, vendor 2, table prefix 'wp_2_'.  They are written the
direct way the shop's database computes the reports: one self-join per
attribute key and UNION of the sale and refund sums.  The test suite runs them
in DuckDB and compares with the Spark jobs, so they check the one-pass rewrite.
"""

# Text to number: leading numeric prefix after white space, else 0; NULL stays NULL.
_PREFIX = "regexp_extract({x}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1)"
NUM = (
    "(CASE WHEN {x} IS NULL THEN NULL "
    f"WHEN NOT regexp_matches(regexp_extract({_PREFIX}, '^[+-]?([0-9]*\\.?[0-9]*)', 1), '[1-9]') "
    "THEN CAST(0 AS DECIMAL(38,6)) "
    f"ELSE TRY_CAST({_PREFIX} AS DECIMAL(38,6)) END)"
)

# Round a double to cents, halves to even.
ROUND2 = "(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100)"

PERIOD_FILTER = "post_date >= TIMESTAMP '2023-01-01 00:00:00' AND post_date <= TIMESTAMP '2024-01-01 00:00:00'"

COMPLETED_ORDERS_IN_RANGE_SQL = (
    "SELECT ID AS post_id, post_date FROM posts "
    f"WHERE post_type = 'shop_order' AND post_status = 'wc-completed' AND {PERIOD_FILTER}"
)

ALL_COMPLETED_ORDERS_SQL = (
    "SELECT ID AS post_id, post_date FROM posts WHERE post_type = 'shop_order' AND post_status = 'wc-completed'"
)


def _attr(key: str) -> str:
    return f"(SELECT order_item_id, meta_value FROM order_itemmeta WHERE meta_key = '{key}')"


def _driver(post_type: str, parent: str) -> str:
    return (
        f"(SELECT oi.order_item_id, p.{parent}, m.meta_value AS product_id "
        "FROM order_itemmeta m JOIN order_items oi ON oi.order_item_id = m.order_item_id "
        "JOIN posts p ON p.ID = oi.order_id "
        f"WHERE m.meta_key = '_product_id' AND p.post_type = '{post_type}')"
    )


SALE_LINES_WIDE_SQL = (
    "SELECT d.order_item_id, d.post_parent AS parent_post, d.product_id, q.meta_value AS qty, "
    "t.meta_value AS total, c.meta_value AS commission "
    f"FROM {_driver('shop_order_vendor', 'post_parent')} d "
    f"LEFT JOIN {_attr('_qty')} q ON q.order_item_id = d.order_item_id "
    f"LEFT JOIN {_attr('_line_total')} t ON t.order_item_id = q.order_item_id "
    f"LEFT JOIN {_attr('_vendor_commission')} c ON c.order_item_id = t.order_item_id"
)

REFUND_LINES_WIDE_SQL = (
    "SELECT d.order_item_id, d.post_parent AS parent_post, d.product_id, q.meta_value AS qty, t.meta_value AS total "
    f"FROM {_driver('shop_order_refund', 'post_parent')} d "
    f"LEFT JOIN {_attr('_qty')} q ON q.order_item_id = d.order_item_id "
    f"LEFT JOIN {_attr('_line_total')} t ON t.order_item_id = q.order_item_id"
)

ORDER_LINES_WIDE_SQL = (
    "SELECT d.order_item_id, d.ID AS post_id, d.product_id, t.meta_value AS total "
    f"FROM {_driver('shop_order', 'ID')} d "
    f"LEFT JOIN {_attr('_line_total')} t ON t.order_item_id = d.order_item_id"
)

REFUND_LINES_BY_ORDER_SQL = (
    "SELECT d.order_item_id, d.post_parent AS parent_post, d.product_id, t.meta_value AS total "
    f"FROM {_driver('shop_order_refund', 'post_parent')} d "
    f"LEFT JOIN {_attr('_line_total')} t ON t.order_item_id = d.order_item_id"
)

ORDER_ITEM_SCAN_SQL = (
    "SELECT m.order_item_id, p.ID AS post_id, p.post_type, p.post_parent, m.meta_key, m.meta_value "
    "FROM order_itemmeta m JOIN order_items oi ON oi.order_item_id = m.order_item_id "
    "JOIN posts p ON p.ID = oi.order_id "
    "WHERE m.meta_key IN ('_product_id', '_qty', '_line_total', '_vendor_commission') "
    "AND p.post_type IN ('shop_order', 'shop_order_vendor', 'shop_order_refund')"
)

SALE_LINES_DISTINCT_SQL = (
    f"SELECT DISTINCT product_id, qty, total, commission, parent_post FROM ({SALE_LINES_WIDE_SQL}) w "
    f"WHERE parent_post IN (SELECT post_id FROM ({COMPLETED_ORDERS_IN_RANGE_SQL}) o)"
)

REFUND_LINES_DISTINCT_SQL = (
    f"SELECT DISTINCT product_id, qty, total, parent_post FROM ({REFUND_LINES_WIDE_SQL}) w "
    f"WHERE parent_post IN (SELECT post_id FROM ({COMPLETED_ORDERS_IN_RANGE_SQL}) o)"
)

PRODUCT_SALE_SUMS_SQL = (
    f"SELECT product_id, SUM({NUM.format(x='qty')}) AS qty_sum, SUM({NUM.format(x='total')}) AS total_sum, "
    f"SUM({NUM.format(x='commission')}) AS commission_sum FROM ({SALE_LINES_DISTINCT_SQL}) s GROUP BY product_id"
)

PRODUCT_REFUND_SUMS_SQL = (
    f"SELECT product_id, SUM({NUM.format(x='qty')}) AS qty_refunded, SUM({NUM.format(x='total')}) AS total_refunded "
    f"FROM ({REFUND_LINES_DISTINCT_SQL}) r GROUP BY product_id"
)

PRODUCT_SALE_REFUND_UNION_SQL = (
    "SELECT product_id, qty_sum AS product_qty, total_sum AS product_total, "
    "CAST(0 AS DECIMAL(38,6)) AS product_qty_refunded, CAST(0 AS DECIMAL(38,6)) AS product_total_refunded, "
    f"commission_sum AS product_commission FROM ({PRODUCT_SALE_SUMS_SQL}) s "
    "UNION SELECT product_id, CAST(0 AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6)), qty_refunded, total_refunded, "
    f"CAST(0 AS DECIMAL(38,6)) FROM ({PRODUCT_REFUND_SUMS_SQL}) r"
)

PRODUCT_NETTING_SQL = (
    "SELECT u.product_id, p.post_author AS vendor_id, SUM(u.product_qty) AS quantity_sold, "
    "SUM(u.product_qty_refunded) AS quantity_refunded, "
    "SUM(u.product_qty) - ABS(SUM(u.product_qty_refunded)) AS resulting_quantity, "
    "SUM(u.product_total) AS total_sold, ABS(SUM(u.product_total_refunded)) AS total_refunded, "
    "SUM(u.product_total) - ABS(SUM(u.product_total_refunded)) AS resulting_total "
    f"FROM ({PRODUCT_SALE_REFUND_UNION_SQL}) u "
    "JOIN posts p ON p.post_type = 'product' AND p.ID = TRY_CAST(u.product_id AS BIGINT) "
    "GROUP BY u.product_id, p.post_author"
)

COMMISSION_SPLIT_SQL = (
    "SELECT n.product_id, "
    "CAST(s.commission_sum AS DOUBLE) / NULLIF(CAST(s.qty_sum AS DOUBLE), 0) AS unit_commission, "
    "CAST(s.commission_sum AS DOUBLE) / NULLIF(CAST(s.qty_sum AS DOUBLE), 0) * CAST(n.resulting_quantity AS DOUBLE) "
    "AS vendor_payout, "
    "CAST(n.resulting_total AS DOUBLE) - CAST(s.commission_sum AS DOUBLE) / NULLIF(CAST(s.qty_sum AS DOUBLE), 0) "
    "* CAST(n.resulting_quantity AS DOUBLE) AS store_payout "
    f"FROM ({PRODUCT_NETTING_SQL}) n LEFT JOIN ({PRODUCT_SALE_SUMS_SQL}) s ON s.product_id = n.product_id"
)

ORDER_PRODUCT_TOTALS_SQL = (
    f"SELECT post_id, SUM({NUM.format(x='total')}) AS product_total FROM ({ORDER_LINES_WIDE_SQL}) l GROUP BY post_id"
)

ORDER_REFUND_TOTALS_SQL = (
    f"SELECT parent_post, SUM({NUM.format(x='total')}) AS refund_total FROM ({REFUND_LINES_BY_ORDER_SQL}) l "
    "GROUP BY parent_post"
)


def _post_attr(key: str) -> str:
    return f"(SELECT post_id, meta_value FROM postmeta WHERE meta_key = '{key}')"


ORDER_ATTRIBUTES_WIDE_SQL = (
    "SELECT d.post_id, d.meta_value AS payment_method, f.meta_value AS first_name, l.meta_value AS last_name, "
    "t.meta_value AS order_total, f.meta_value || ' ' || l.meta_value AS customer_name "
    f"FROM {_post_attr('_payment_method_title')} d "
    f"LEFT JOIN {_post_attr('_billing_first_name')} f ON f.post_id = d.post_id "
    f"LEFT JOIN {_post_attr('_billing_last_name')} l ON l.post_id = f.post_id "
    f"LEFT JOIN {_post_attr('_order_total')} t ON t.post_id = l.post_id"
)


def _vendor_dim(cap_key: str, vendor_filter: str = "") -> str:
    return (
        "SELECT u.ID AS vendor_id, u.display_name AS vendor_name FROM users u "
        "JOIN usermeta m ON m.user_id = u.ID "
        f"WHERE m.meta_key = '{cap_key}' AND m.meta_value ILIKE '%vendor%'{vendor_filter}"
    )


VENDOR_DIM_SQL = _vendor_dim("wp_capabilities")
VENDOR_DIM_ONE_SQL = _vendor_dim("wp_capabilities", " AND u.ID = 2")
VENDOR_DIM_PREFIXED_SQL = _vendor_dim("wp_2_capabilities")

VENDOR_FILTER_CHOICES_SQL = (
    "SELECT u.ID AS vendor_id, u.display_name FROM users u WHERE EXISTS (SELECT 1 FROM usermeta m "
    "WHERE m.user_id = u.ID AND m.meta_key = 'wp_capabilities' AND m.meta_value ILIKE '%\"vendor\"%')"
)

PRODUCT_DIM_SQL = (
    "SELECT p.ID AS product_id, p.post_title AS product_name, s.meta_value AS product_sku, v.vendor_id, v.vendor_name "
    "FROM posts p LEFT JOIN (SELECT post_id, meta_value FROM postmeta WHERE meta_key = '_sku') s ON s.post_id = p.ID "
    f"JOIN ({VENDOR_DIM_SQL}) v ON v.vendor_id = p.post_author WHERE p.post_type = 'product'"
)

VENDOR_ROLE_MISMATCH_SQL = (
    "SELECT u.ID AS vendor_id, u.display_name, f.in_reports, f.in_filter FROM users u JOIN ("
    "SELECT user_id, COALESCE(BOOL_OR(meta_value ILIKE '%vendor%'), false) AS in_reports, "
    "COALESCE(BOOL_OR(meta_value ILIKE '%\"vendor\"%'), false) AS in_filter "
    "FROM usermeta WHERE meta_key = 'wp_capabilities' GROUP BY user_id) f ON f.user_id = u.ID "
    "WHERE f.in_reports <> f.in_filter"
)

META_NUMBER_PARSE_SQL = (
    f"SELECT order_item_id, meta_key, meta_value, {NUM.format(x='meta_value')} AS number FROM order_itemmeta "
    "WHERE meta_key IN ('_qty', '_line_total', '_vendor_commission')"
)

MONEY_TEXT_FORMAT_SQL = (
    "SELECT post_id, meta_value, amount, '$' || rtrim(rtrim(CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR), '0'), '.') "
    f"AS text FROM (SELECT m.post_id, m.meta_value, {ROUND2.format(x=NUM.format(x='m.meta_value'))} AS amount "
    "FROM postmeta m JOIN posts p ON p.ID = m.post_id AND p.post_type = 'shop_order' "
    "WHERE m.meta_key = '_order_total') x"
)

EAV_DUPLICATE_KEYS_SQL = (
    "SELECT 'order_itemmeta' AS table_name, order_item_id AS entity_id, meta_key, COUNT(*) AS rows, "
    "COUNT(DISTINCT meta_value) AS distinct_values FROM order_itemmeta GROUP BY order_item_id, meta_key "
    "HAVING COUNT(*) > 1 UNION ALL "
    "SELECT 'postmeta', post_id, meta_key, COUNT(*), COUNT(DISTINCT meta_value) FROM postmeta "
    "GROUP BY post_id, meta_key HAVING COUNT(*) > 1 UNION ALL "
    "SELECT 'usermeta', user_id, meta_key, COUNT(*), COUNT(DISTINCT meta_value) FROM usermeta "
    "GROUP BY user_id, meta_key HAVING COUNT(*) > 1"
)

UNPARSABLE_META_VALUES_SQL = (
    "SELECT 'order_itemmeta' AS table_name, order_item_id AS entity_id, meta_key, meta_value, "
    f"{NUM.format(x='meta_value')} AS parsed FROM order_itemmeta "
    "WHERE meta_key IN ('_product_id', '_qty', '_line_total', '_vendor_commission') "
    "AND meta_value IS NOT NULL AND NOT regexp_full_match(meta_value, '-?[0-9]+(\\.[0-9]+)?') UNION ALL "
    f"SELECT 'postmeta', post_id, meta_key, meta_value, {NUM.format(x='meta_value')} FROM postmeta "
    "WHERE meta_key = '_order_total' AND meta_value IS NOT NULL "
    "AND NOT regexp_full_match(meta_value, '-?[0-9]+(\\.[0-9]+)?')"
)

ORPHAN_ORDER_ITEMS_SQL = (
    "SELECT oi.order_item_id, oi.order_id, oi.order_item_type, "
    "(SELECT COUNT(*) FROM order_itemmeta m WHERE m.order_item_id = oi.order_item_id) AS meta_rows "
    "FROM order_items oi WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = oi.order_id)"
)

REPORT_EXCLUDED_SALES_SQL = (
    "SELECT product_id, reason, COUNT(*) AS lines, SUM(" + NUM.format(x="total") + ") AS total FROM ("
    "SELECT s.product_id, s.total, CASE WHEN p.ID IS NULL THEN 'no_product' "
    "WHEN NOT EXISTS (SELECT 1 FROM (" + VENDOR_DIM_SQL + ") v WHERE v.vendor_id = p.post_author) "
    "THEN 'not_vendor' END AS reason "
    f"FROM ({SALE_LINES_DISTINCT_SQL}) s "
    "LEFT JOIN posts p ON p.post_type = 'product' AND p.ID = TRY_CAST(s.product_id AS BIGINT)) x "
    "WHERE reason IS NOT NULL GROUP BY product_id, reason"
)

REPORT_EXCLUDED_ORDERS_SQL = (
    "SELECT o.post_id, o.post_date, EXISTS (SELECT 1 FROM postmeta m WHERE m.post_id = o.post_id "
    f"AND m.meta_key = '_order_total') AS has_order_total FROM ({COMPLETED_ORDERS_IN_RANGE_SQL}) o "
    "WHERE NOT EXISTS (SELECT 1 FROM postmeta m WHERE m.post_id = o.post_id AND m.meta_key = '_payment_method_title')"
)

LATE_REFUNDS_SQL = (
    "SELECT r.ID AS refund_id, o.ID AS parent_id, o.post_date AS order_date, r.post_date AS refund_date, "
    "CAST((year(r.post_date) * 12 + month(r.post_date)) - (year(o.post_date) * 12 + month(o.post_date)) AS INTEGER) "
    "AS months_late FROM posts r JOIN posts o ON o.ID = r.post_parent "
    "WHERE r.post_type = 'shop_order_refund' AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed' "
    "AND r.post_date IS NOT NULL AND o.post_date IS NOT NULL "
    "AND year(r.post_date) * 12 + month(r.post_date) > year(o.post_date) * 12 + month(o.post_date)"
)

SHOP_DATA_QUALITY_REPORT_SQL = (
    f"SELECT 'eav_duplicate_keys' AS check_name, (SELECT COUNT(*) FROM ({EAV_DUPLICATE_KEYS_SQL}) a) AS offending "
    f"UNION ALL SELECT 'unparsable_meta_values', (SELECT COUNT(*) FROM ({UNPARSABLE_META_VALUES_SQL}) b) "
    f"UNION ALL SELECT 'orphan_order_items', (SELECT COUNT(*) FROM ({ORPHAN_ORDER_ITEMS_SQL}) c) "
    f"UNION ALL SELECT 'report_excluded_sales', (SELECT COALESCE(SUM(lines), 0) FROM ({REPORT_EXCLUDED_SALES_SQL}) d) "
    f"UNION ALL SELECT 'report_excluded_orders', (SELECT COUNT(*) FROM ({REPORT_EXCLUDED_ORDERS_SQL}) e) "
    f"UNION ALL SELECT 'vendor_role_mismatch', (SELECT COUNT(*) FROM ({VENDOR_ROLE_MISMATCH_SQL}) f) "
    f"UNION ALL SELECT 'late_refunds', (SELECT COUNT(*) FROM ({LATE_REFUNDS_SQL}) g)"
)
