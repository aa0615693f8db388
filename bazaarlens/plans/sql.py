"""Plain-SQL statements of what the report jobs return, for their standard parameters.

Period 2023-01-01 to 2023-12-31 (orders up to 2024-01-01 00:00 inclusive),
vendor 2 where a vendor is fixed, months 2021-01 to 2025-12 for the monthly
reports.  The product rows are computed the way the shop's database does it:
distinct sale and refund lines, per-product sums stacked by UNION with zeros,
summed again and joined to every SKU row and vendor role row.  The tests run
these in DuckDB and compare them with the Spark jobs.
"""

from bazaarlens.operators.sql import (
    NUM,
    ORDER_ATTRIBUTES_WIDE_SQL,
    ORDER_PRODUCT_TOTALS_SQL,
    ORDER_REFUND_TOTALS_SQL,
    PERIOD_FILTER,
    REFUND_LINES_WIDE_SQL,
    ROUND2,
    SALE_LINES_DISTINCT_SQL,
    SALE_LINES_WIDE_SQL,
)

_COMPLETED = "post_type = 'shop_order' AND post_status = 'wc-completed'"

# Counted parent orders with the report month they fall in (NULL: one period).
_PARENTS_PERIOD = f"SELECT ID, CAST(NULL AS DATE) AS month FROM posts WHERE {_COMPLETED} AND {PERIOD_FILTER}"
_PARENTS_ALL_TIME = f"SELECT ID, CAST(NULL AS DATE) AS month FROM posts WHERE {_COMPLETED}"
_PARENTS_MONTHLY = (
    "SELECT ID, month FROM ("
    f"SELECT ID, CAST(date_trunc('month', post_date) AS DATE) AS month FROM posts "
    f"WHERE {_COMPLETED} AND post_date IS NOT NULL "
    "UNION ALL "
    f"SELECT ID, CAST(date_trunc('month', post_date) - INTERVAL 1 MONTH AS DATE) FROM posts "
    f"WHERE {_COMPLETED} AND post_date = date_trunc('month', post_date)) m "
    "WHERE month BETWEEN DATE '2021-01-01' AND DATE '2025-12-01'"
)

_PAYOUT = "CAST(commission_sum AS DOUBLE) / NULLIF(CAST(qty_sum AS DOUBLE), 0) * CAST(k * qs - ABS(k * qr) AS DOUBLE)"


def _product_rows(parents: str, vendor_filter: str = "") -> str:
    """Unrounded per-product rows with a ``month`` column (NULL outside monthly runs)."""
    q, t, c = NUM.format(x="qty"), NUM.format(x="total"), NUM.format(x="commission")
    return f"""
WITH parents AS ({parents}),
sale_lines AS (SELECT DISTINCT pa.month, w.product_id, w.qty, w.total, w.commission, w.parent_post
  FROM ({SALE_LINES_WIDE_SQL}) w JOIN parents pa ON pa.ID = w.parent_post),
refund_lines AS (SELECT DISTINCT pa.month, w.product_id, w.qty, w.total, w.parent_post
  FROM ({REFUND_LINES_WIDE_SQL}) w JOIN parents pa ON pa.ID = w.parent_post),
sale_sums AS (SELECT month, product_id, SUM({q}) AS qty_sum, SUM({t}) AS total_sum, SUM({c}) AS commission_sum
  FROM sale_lines GROUP BY month, product_id),
refund_sums AS (SELECT month, product_id, SUM({q}) AS qty_refunded, SUM({t}) AS total_refunded
  FROM refund_lines GROUP BY month, product_id),
stacked AS (
  SELECT month, product_id, qty_sum AS product_qty, total_sum AS product_total,
    CAST(0 AS DECIMAL(38,6)) AS product_qty_refunded, CAST(0 AS DECIMAL(38,6)) AS product_total_refunded,
    commission_sum AS product_commission FROM sale_sums
  UNION
  SELECT month, product_id, CAST(0 AS DECIMAL(38,6)), CAST(0 AS DECIMAL(38,6)), qty_refunded, total_refunded,
    CAST(0 AS DECIMAL(38,6)) FROM refund_sums),
net AS (SELECT month, product_id, SUM(product_qty) AS qs, SUM(product_qty_refunded) AS qr,
  SUM(product_total) AS ts, SUM(product_total_refunded) AS tr FROM stacked GROUP BY month, product_id),
vdim AS (SELECT u.ID AS vendor_id, u.display_name AS vendor_name FROM users u JOIN usermeta m ON m.user_id = u.ID
  WHERE m.meta_key = 'wp_capabilities' AND m.meta_value ILIKE '%vendor%'{vendor_filter}),
vend AS (SELECT vendor_id, MIN(vendor_name) AS vendor_name, COUNT(*) AS vendor_rows FROM vdim GROUP BY vendor_id),
sku AS (SELECT post_id, MIN(meta_value) AS product_sku, COUNT(*) AS sku_rows FROM postmeta
  WHERE meta_key = '_sku' GROUP BY post_id),
products AS (SELECT ID AS product_id, post_title AS product_name, post_author FROM posts WHERE post_type = 'product'),
joined AS (
  SELECT n.month, pr.product_id, pr.product_name, sku.product_sku, vend.vendor_id, vend.vendor_name,
    GREATEST(COALESCE(sku.sku_rows, 0), 1) * vend.vendor_rows AS k, n.qs, n.qr, n.ts, n.tr,
    ss.qty_sum, ss.commission_sum
  FROM net n JOIN products pr ON pr.product_id = TRY_CAST(n.product_id AS BIGINT)
  LEFT JOIN sku ON sku.post_id = pr.product_id
  JOIN vend ON vend.vendor_id = pr.post_author
  LEFT JOIN sale_sums ss ON ss.product_id = n.product_id AND ss.month IS NOT DISTINCT FROM n.month)
SELECT month, product_id, product_name, product_sku, vendor_id, vendor_name,
  k * qs AS quantity_sold, k * qr AS quantity_refunded, k * qs - ABS(k * qr) AS resulting_quantity,
  k * ts AS total_sold, ABS(k * tr) AS total_refunded, k * ts - ABS(k * tr) AS resulting_total,
  {_PAYOUT} AS vendor_payout,
  CAST(k * ts - ABS(k * tr) AS DOUBLE) - {_PAYOUT} AS store_payout
FROM joined"""


def _product_report(rows: str, month: str = "") -> str:
    r = ROUND2.format
    return (
        f"SELECT {month}product_id, product_name, product_sku, vendor_id, vendor_name, "
        "CAST(quantity_sold AS DOUBLE) AS quantity_sold, CAST(quantity_refunded AS DOUBLE) AS quantity_refunded, "
        "CAST(resulting_quantity AS DOUBLE) AS resulting_quantity, "
        f"{r(x='total_sold')} AS total_sold, {r(x='total_refunded')} AS total_refunded, "
        f"{r(x='resulting_total')} AS resulting_total, {r(x='vendor_payout')} AS vendor_payout, "
        f"{r(x='store_payout')} AS store_payout FROM ({rows}) p"
    )


def _basic_report(rows: str) -> str:
    return (
        "SELECT product_name, product_sku, vendor_name, CAST(resulting_quantity AS DOUBLE) AS quantity_sold "
        f"FROM ({rows}) p"
    )


# Round an exact decimal to cents, halves to even, as a double.
ROUND2_EXACT = "CAST(round_even({x}, 2) AS DOUBLE)"


def _vendor_report(rows: str, month: str = "") -> str:
    e = ROUND2_EXACT.format
    return (
        f"SELECT {month}vendor_id, MIN(vendor_name) AS vendor_name, CAST(SUM(quantity_sold) AS DOUBLE) AS items_sold, "
        "CAST(SUM(quantity_refunded) AS DOUBLE) AS items_refunded, "
        "CAST(SUM(resulting_quantity) AS DOUBLE) AS resulting_items_sold, "
        f"{e(x='SUM(total_sold)')} AS total_sold, {e(x='SUM(total_refunded)')} AS total_refunded, "
        f"{e(x='SUM(resulting_total)')} AS resulting_total_sold, "
        f"{e(x='SUM(CAST(vendor_payout AS DECIMAL(38,10)))')} AS vendor_payout, "
        f"{e(x='SUM(CAST(store_payout AS DECIMAL(38,10)))')} AS store_payout FROM ({rows}) p GROUP BY {month}vendor_id"
    )


PRODUCT_ROWS_SQL = _product_rows(_PARENTS_PERIOD)
PRODUCT_ROWS_VENDOR_SQL = _product_rows(_PARENTS_PERIOD, " AND u.ID = 2")
PRODUCT_ROWS_ALL_TIME_SQL = _product_rows(_PARENTS_ALL_TIME)
PRODUCT_ROWS_MONTHLY_SQL = _product_rows(_PARENTS_MONTHLY)

REPORT_BY_PRODUCT_SQL = _product_report(PRODUCT_ROWS_SQL)
REPORT_BY_PRODUCT_VENDOR_SQL = _product_report(PRODUCT_ROWS_VENDOR_SQL)
REPORT_BY_PRODUCT_ALL_TIME_SQL = _product_report(PRODUCT_ROWS_ALL_TIME_SQL)
REPORT_BY_PRODUCT_MONTHLY_SQL = _product_report(PRODUCT_ROWS_MONTHLY_SQL, "month, ")
REPORT_BASIC_BY_PRODUCT_SQL = _basic_report(PRODUCT_ROWS_SQL)
REPORT_BASIC_BY_PRODUCT_VENDOR_SQL = _basic_report(PRODUCT_ROWS_VENDOR_SQL)
REPORT_BY_VENDOR_SQL = _vendor_report(PRODUCT_ROWS_SQL)
REPORT_BY_VENDOR_ONE_SQL = _vendor_report(PRODUCT_ROWS_VENDOR_SQL)
REPORT_BY_VENDOR_ALL_TIME_SQL = _vendor_report(PRODUCT_ROWS_ALL_TIME_SQL)
REPORT_BY_VENDOR_MONTHLY_SQL = _vendor_report(PRODUCT_ROWS_MONTHLY_SQL, "month, ")


def _order_rows(order_filter: str) -> str:
    ot = NUM.format(x="a.order_total")
    return f"""
WITH orders AS (SELECT ID FROM posts WHERE {_COMPLETED}{order_filter}),
base AS (
  SELECT a.post_id, a.customer_name, a.payment_method, {ot} AS ot, pt.product_total AS pt,
    CASE WHEN pt.product_total IS NOT NULL THEN rt.refund_total END AS r
  FROM orders o JOIN ({ORDER_ATTRIBUTES_WIDE_SQL}) a ON a.post_id = o.ID
  LEFT JOIN ({ORDER_PRODUCT_TOTALS_SQL}) pt ON pt.post_id = o.ID
  LEFT JOIN ({ORDER_REFUND_TOTALS_SQL}) rt ON rt.parent_post = pt.post_id),
calc AS (SELECT *, {ROUND2.format(x='CAST(ot AS DOUBLE) / NULLIF(CAST(pt AS DOUBLE), 0)')} AS ratio FROM base)
SELECT post_id, customer_name, payment_method, CAST(ot AS DOUBLE) AS order_total, CAST(pt AS DOUBLE) AS product_total,
  CAST(ot - pt AS DOUBLE) AS fee, ratio AS fee_ratio,
  ABS(CAST(COALESCE(r, 0) AS DOUBLE)) * ratio AS refund_grossed,
  CAST(ot AS DOUBLE) - ABS(CAST(COALESCE(r, 0) AS DOUBLE)) * ratio AS net_sale
FROM calc"""


ORDER_ROWS_SQL = _order_rows(f" AND {PERIOD_FILTER}")
ORDER_ROWS_ALL_TIME_SQL = _order_rows("")


def _order_report(rows: str) -> str:
    r = ROUND2.format
    return (
        "SELECT post_id, customer_name, payment_method, "
        f"{r(x='order_total')} AS order_total, {r(x='product_total')} AS product_total, {r(x='fee')} AS fee, "
        f"{r(x='refund_grossed')} AS refund_total, {r(x='net_sale')} AS net_sale FROM ({rows}) o"
    )


REPORT_BY_ORDER_SQL = _order_report(ORDER_ROWS_SQL)
REPORT_BY_ORDER_ALL_TIME_SQL = _order_report(ORDER_ROWS_ALL_TIME_SQL)
ORDER_FEE_RATIO_SQL = f"SELECT post_id, order_total, product_total, fee, fee_ratio FROM ({ORDER_ROWS_SQL}) o"
ORDER_REFUND_GROSSUP_SQL = f"SELECT post_id, refund_grossed, net_sale FROM ({ORDER_ROWS_SQL}) o"

# Dollar text of a rounded amount: shortest plain decimal, at most two places.
MONEY = "('$' || rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), '0'), '.'))"
REFUND_MONEY = "('-$' || rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), '0'), '.'))"

DISPLAY_BY_PRODUCT_SQL = (
    "SELECT product_id, product_name, product_sku, vendor_id, vendor_name, quantity_sold, quantity_refunded, "
    "resulting_quantity AS resulting_quantity_sold, "
    f"{MONEY.format(x='total_sold')} AS total_sold, {REFUND_MONEY.format(x='total_refunded')} AS total_refunded, "
    f"{MONEY.format(x='resulting_total')} AS resulting_total_sold, {MONEY.format(x='vendor_payout')} AS vendor_payout, "
    f"{MONEY.format(x='store_payout')} AS store_payout FROM ({REPORT_BY_PRODUCT_SQL}) r"
)
DISPLAY_BASIC_BY_PRODUCT_SQL = REPORT_BASIC_BY_PRODUCT_SQL
DISPLAY_BY_VENDOR_SQL = (
    "SELECT vendor_id, vendor_name, items_sold, items_refunded, resulting_items_sold, "
    f"{MONEY.format(x='total_sold')} AS total_sold, {REFUND_MONEY.format(x='total_refunded')} AS total_refunded, "
    f"{MONEY.format(x='resulting_total_sold')} AS resulting_total_sold, "
    f"{MONEY.format(x='vendor_payout')} AS vendor_payout, {MONEY.format(x='store_payout')} AS store_payout "
    f"FROM ({REPORT_BY_VENDOR_SQL}) r"
)
DISPLAY_BY_ORDER_SQL = (
    "SELECT post_id, customer_name, payment_method, "
    f"{MONEY.format(x='order_total')} AS order_total, {MONEY.format(x='product_total')} AS product_total, "
    f"{MONEY.format(x='fee')} AS fee, {REFUND_MONEY.format(x='refund_total')} AS refund_total, "
    f"{MONEY.format(x='net_sale')} AS net_sale FROM ({REPORT_BY_ORDER_SQL}) r"
)

# The persisted line table: distinct sale lines and distinct refund lines, each
# with its parent post's date, status and month and the numbers read from the texts.
LINE_FACTS_SQL = (
    "SELECT l.kind, l.parent_post, p.post_date AS order_date, p.post_status AS order_status, "
    "CAST(date_trunc('month', p.post_date) AS DATE) AS order_month, l.product_id, l.qty, l.total, l.commission, "
    f"CAST({NUM.format(x='l.qty')} AS DECIMAL(26,6)) AS qty_num, "
    f"CAST({NUM.format(x='l.total')} AS DECIMAL(26,6)) AS total_num, "
    f"CAST({NUM.format(x='l.commission')} AS DECIMAL(26,6)) AS commission_num "
    "FROM (SELECT DISTINCT 'sale' AS kind, product_id, qty, total, commission, parent_post "
    f"FROM ({SALE_LINES_WIDE_SQL}) s "
    "UNION ALL SELECT DISTINCT 'refund', product_id, qty, total, CAST(NULL AS VARCHAR), parent_post "
    f"FROM ({REFUND_LINES_WIDE_SQL}) r) l "
    "LEFT JOIN posts p ON p.ID = l.parent_post"
)

# What the exports return for the standard run: the default report's file and its row
# count, and one row count per vendor with product rows.
EXPORT_REPORT_CSV_SQL = (
    "SELECT 'Export basic_by_product 2023-01-01 to 2023-12-31.csv' AS file_name, COUNT(*) AS data_rows "
    f"FROM ({REPORT_BASIC_BY_PRODUCT_SQL}) r HAVING COUNT(*) > 0"
)
VENDOR_STATEMENT_ROWS_SQL = f"SELECT vendor_id, COUNT(*) AS data_rows FROM ({REPORT_BY_PRODUCT_SQL}) r GROUP BY vendor_id"

_AMOUNT = "round_even(SUM(CAST({x} AS DECIMAL(38,8))), 2)::DOUBLE"
REPORT_BY_PAYMENT_METHOD_SQL = (
    "SELECT MIN(trim(payment_method)) AS payment_method, COUNT(DISTINCT post_id) AS orders, "
    f"{_AMOUNT.format(x='order_total')} AS order_total, {_AMOUNT.format(x='fee')} AS fee, "
    f"{_AMOUNT.format(x='refund_grossed')} AS refund_total, {_AMOUNT.format(x='net_sale')} AS net_sale "
    f"FROM ({ORDER_ROWS_SQL}) o GROUP BY lower(trim(payment_method))"
)

# Products as the product report joins them, with the number of joined rows.
_REPORTED_PRODUCTS = """SELECT p.ID AS product_id, v.vendor_id, v.vendor_name,
    GREATEST((SELECT COUNT(*) FROM postmeta s WHERE s.post_id = p.ID AND s.meta_key = '_sku'), 1) * v.vendor_rows AS k
  FROM posts p JOIN (SELECT u.ID AS vendor_id, MIN(u.display_name) AS vendor_name, COUNT(*) AS vendor_rows
    FROM users u JOIN usermeta m ON m.user_id = u.ID
    WHERE m.meta_key = 'wp_capabilities' AND m.meta_value ILIKE '%vendor%' GROUP BY u.ID) v ON v.vendor_id = p.post_author
  WHERE p.post_type = 'product'"""

_TOTAL = NUM.format(x="l.total")
ORDER_VENDOR_RECONCILIATION_SQL = f"""
WITH products AS ({_REPORTED_PRODUCTS}),
own AS ({ORDER_PRODUCT_TOTALS_SQL}),
wide AS (SELECT l.parent_post, SUM({_TOTAL}) AS amount FROM ({SALE_LINES_WIDE_SQL}) l GROUP BY l.parent_post),
once AS (SELECT l.parent_post, SUM({_TOTAL}) AS amount, SUM({_TOTAL} * p.k) AS reported
  FROM ({SALE_LINES_DISTINCT_SQL}) l LEFT JOIN products p ON p.product_id = TRY_CAST(l.product_id AS BIGINT) GROUP BY l.parent_post)
SELECT o.ID AS post_id, COALESCE(own.product_total, 0) AS order_lines, COALESCE(wide.amount, 0) AS vendor_lines,
  COALESCE(once.amount, 0) AS distinct_lines, COALESCE(once.reported, 0) AS reported,
  COALESCE(own.product_total, 0) - COALESCE(once.reported, 0) AS gap
FROM posts o LEFT JOIN own ON own.post_id = o.ID LEFT JOIN wide ON wide.parent_post = o.ID LEFT JOIN once ON once.parent_post = o.ID
WHERE {_COMPLETED.replace("post_", "o.post_")} AND {PERIOD_FILTER.replace("post_", "o.post_")}"""

# Every order month is evaluated again in each later month, with the refunds known by then.
VENDOR_SETTLEMENTS_MONTHLY_SQL = f"""
WITH products AS ({_REPORTED_PRODUCTS}),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
parents AS (SELECT ID, CAST(date_trunc('month', post_date) AS DATE) AS month FROM posts
  WHERE {_COMPLETED} AND post_date >= DATE '2021-01-01' AND post_date < DATE '2026-01-01'),
sales AS (SELECT month, product_id, SUM({NUM.format(x="qty")}) AS qty, SUM({NUM.format(x="commission")}) AS commission
  FROM (SELECT DISTINCT p.month, l.product_id, l.qty, l.total, l.commission, l.parent_post
    FROM ({SALE_LINES_WIDE_SQL}) l JOIN parents p ON p.ID = l.parent_post) s GROUP BY month, product_id),
refunds AS (SELECT p.month, l.product_id, l.qty, l.total, l.parent_post, CAST(date_trunc('month', r.post_date) AS DATE) AS filed
  FROM ({REFUND_LINES_WIDE_SQL}) l JOIN parents p ON p.ID = l.parent_post
  JOIN order_items i ON i.order_item_id = l.order_item_id JOIN posts r ON r.ID = i.order_id),
known AS (SELECT month, settled, product_id, SUM({NUM.format(x="qty")}) AS qty
  FROM (SELECT DISTINCT r.month, m.month AS settled, r.product_id, r.qty, r.total, r.parent_post
    FROM refunds r JOIN months m ON m.month >= r.month AND (r.filed IS NULL OR r.filed <= m.month)) d GROUP BY month, settled, product_id),
payouts AS (SELECT s.month, m.month AS settled, p.vendor_id,
    SUM(CAST(CAST(s.commission AS DOUBLE) / NULLIF(CAST(s.qty AS DOUBLE), 0)
      * CAST(p.k * s.qty - ABS(p.k * COALESCE(k.qty, 0)) AS DOUBLE) AS DECIMAL(38,10))) AS payout
  FROM sales s JOIN months m ON m.month >= s.month JOIN products p ON p.product_id = TRY_CAST(s.product_id AS BIGINT)
  LEFT JOIN known k ON k.month = s.month AND k.settled = m.month AND k.product_id = s.product_id
  GROUP BY s.month, m.month, p.vendor_id),
steps AS (SELECT *, COALESCE(payout, 0) - COALESCE(LAG(payout) OVER (PARTITION BY month, vendor_id ORDER BY settled), 0) AS step FROM payouts),
present AS (SELECT month, product_id FROM sales UNION SELECT filed, product_id FROM refunds WHERE filed > month AND filed < DATE '2026-01-01'),
vendors AS (SELECT DISTINCT a.month, p.vendor_id, p.vendor_name FROM present a JOIN products p ON p.product_id = TRY_CAST(a.product_id AS BIGINT)),
sums AS (SELECT v.month, v.vendor_id, v.vendor_name,
    round_even(COALESCE(SUM(CASE WHEN s.month = s.settled THEN s.step END), 0), 2) AS new_payout,
    round_even(COALESCE(SUM(CASE WHEN s.month < s.settled THEN s.step END), 0), 2) AS late_correction
  FROM vendors v LEFT JOIN steps s ON s.settled = v.month AND s.vendor_id = v.vendor_id GROUP BY v.month, v.vendor_id, v.vendor_name)
SELECT month, vendor_id, vendor_name, CAST(new_payout AS DOUBLE) AS new_payout, CAST(late_correction AS DOUBLE) AS late_correction,
  CAST(new_payout + late_correction AS DOUBLE) AS settlement FROM sums"""
