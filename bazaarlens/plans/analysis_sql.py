"""Plain-SQL statements of what the analyses return, for their standard parameters.

They count and compare the direct way (distinct counts per total, all earlier
lines of a product, every subset of a basket, all pairs of names); the tests run
them in DuckDB and compare them with the Spark jobs.
"""

from bazaarlens.operators.sql import NUM, SALE_LINES_WIDE_SQL
from bazaarlens.plans.sql import VENDOR_SETTLEMENTS_MONTHLY_SQL

# A text without white space around it; NULL if nothing is left.
TRIMMED = "NULLIF(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '')"
_EMAIL = f"lower({TRIMMED.format(x='meta_value')})"

_DATED_ORDERS = "SELECT ID AS post_id, post_date FROM posts WHERE post_type = 'shop_order' AND post_status = 'wc-completed' AND post_date IS NOT NULL"

VENDOR_SALES_SQL = f"""
SELECT o.post_id, o.post_date, p.post_author AS vendor_id, {NUM.format(x='l.total')} AS amount
FROM (SELECT DISTINCT product_id, qty, total, commission, parent_post FROM ({SALE_LINES_WIDE_SQL}) w) l
JOIN ({_DATED_ORDERS}) o ON o.post_id = l.parent_post
JOIN posts p ON p.post_type = 'product' AND p.ID = TRY_CAST(l.product_id AS BIGINT)
WHERE p.post_author IN (SELECT u.ID FROM users u JOIN usermeta m ON m.user_id = u.ID
  WHERE m.meta_key = 'wp_capabilities' AND m.meta_value ILIKE '%vendor%')"""

SALES_SUBTOTALS_SQL = f"""
WITH titles AS (SELECT post_id, MIN(lower({TRIMMED.format(x='meta_value')})) AS payment_method FROM postmeta
  WHERE meta_key = '_payment_method_title' GROUP BY post_id),
sales AS (SELECT s.post_id, CAST(date_trunc('month', post_date) AS DATE) AS month, vendor_id, payment_method, amount
  FROM ({VENDOR_SALES_SQL}) s LEFT JOIN titles USING (post_id) WHERE post_date >= '2021-01-01' AND post_date < '2026-01-01')
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(vendor_id) = 0 THEN 'vendor_id' END,
    CASE WHEN GROUPING(payment_method) = 0 THEN 'payment_method' END) AS level,
  month, vendor_id, payment_method, COUNT(DISTINCT post_id) AS orders, SUM(amount) AS total_sold
FROM sales GROUP BY CUBE (month, vendor_id, payment_method) HAVING COUNT(*) > 0"""

CUSTOMER_RETENTION_MONTHLY_SQL = f"""
WITH customers AS (SELECT DISTINCT post_id, {_EMAIL} AS customer FROM postmeta WHERE meta_key = '_billing_email' AND {_EMAIL} IS NOT NULL),
bought AS (SELECT customer, post_id, CAST(date_trunc('month', post_date) AS DATE) AS month FROM ({_DATED_ORDERS}) o JOIN customers USING (post_id)),
cohorts AS (SELECT customer, MIN(month) AS cohort_month FROM bought GROUP BY customer)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, COUNT(DISTINCT customer) AS customers,
  COUNT(DISTINCT post_id) AS orders, (SELECT COUNT(*) FROM cohorts c WHERE c.cohort_month = k.cohort_month) AS cohort_size
FROM bought JOIN cohorts k USING (customer) GROUP BY k.cohort_month, month"""


def _largest(table: str, entity: str, keys: dict) -> str:
    columns = ", ".join(f"MAX(CASE WHEN meta_key = '{key}' THEN {NUM.format(x='meta_value')} END) AS {name}" for name, key in keys.items())
    return f"SELECT {entity}, {columns} FROM {table} GROUP BY {entity}"


MISSING_COMMISSION_CLAIMS_SQL = f"""
WITH sold AS (SELECT i.order_item_id, o.ID AS order_id, o.post_date AS order_date, CAST(trunc(product) AS BIGINT) AS product_id, total, commission
  FROM order_items i JOIN posts v ON v.ID = i.order_id AND v.post_type = 'shop_order_vendor'
  JOIN posts o ON o.ID = v.post_parent AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed' AND o.post_date IS NOT NULL
  JOIN ({_largest('order_itemmeta', 'order_item_id', {'product': '_product_id', 'total': '_line_total', 'commission': '_vendor_commission'})}) m
    USING (order_item_id) WHERE product IS NOT NULL AND total > 0),
rated AS (SELECT c.order_item_id, arg_max(CAST(e.commission AS DOUBLE) / CAST(e.total AS DOUBLE), (e.order_date, e.order_item_id)) AS rate
  FROM sold c JOIN sold e ON e.product_id = c.product_id AND e.order_date < c.order_date AND e.commission > 0 AND e.commission <= e.total
  WHERE COALESCE(c.commission, 0) <= 0 GROUP BY c.order_item_id)
SELECT s.order_item_id, s.order_id, p.post_author AS vendor_id, s.product_id, s.order_date, s.total, r.rate, r.rate * CAST(s.total AS DOUBLE) AS expected_commission
FROM sold s LEFT JOIN rated r USING (order_item_id) LEFT JOIN posts p ON p.ID = s.product_id AND p.post_type = 'product'
WHERE COALESCE(s.commission, 0) <= 0"""

REFUND_RECONCILIATION_SQL = f"""
WITH refunds AS (SELECT r.ID AS post_id, r.post_parent AS order_id FROM posts r JOIN posts o ON o.ID = r.post_parent AND o.post_type = 'shop_order'
  WHERE r.post_type = 'shop_order_refund'),
amounts AS ({_largest('postmeta', 'post_id', {'amount': '_refund_amount'})}),
numbers AS ({_largest('order_itemmeta', 'order_item_id', {'total': '_line_total', 'tax': '_line_tax', 'refunded_item': '_refunded_item_id', 'qty': '_qty'})}),
items AS (SELECT r.order_id, n.* FROM order_items i JOIN refunds r ON r.post_id = i.order_id LEFT JOIN numbers n USING (order_item_id)),
paid AS (SELECT order_id, COUNT(*) AS refunds, SUM(COALESCE(amount, 0)) AS refund_amount FROM refunds LEFT JOIN amounts USING (post_id) GROUP BY order_id),
lines AS (SELECT order_id, -SUM(COALESCE(total, 0) + COALESCE(tax, 0)) AS line_refunds FROM items GROUP BY order_id),
returned AS (SELECT order_id, refunded_item, ABS(SUM(COALESCE(qty, 0))) AS returned FROM items WHERE refunded_item <> 0 GROUP BY order_id, refunded_item),
beyond AS (SELECT order_id, COUNT(*) AS n FROM returned r JOIN numbers s ON s.order_item_id = CAST(r.refunded_item AS BIGINT) WHERE r.returned > s.qty GROUP BY order_id)
SELECT order_id, refunds, refund_amount, COALESCE(line_refunds, 0) AS line_refunds, refund_amount - COALESCE(line_refunds, 0) AS unexplained, COALESCE(n, 0) AS over_refunded_items
FROM paid LEFT JOIN lines USING (order_id) LEFT JOIN beyond USING (order_id)"""

# Balances month by month, each from the one before.
VENDOR_PAYMENT_RUNS_SQL = f"""
WITH RECURSIVE owed AS (SELECT vendor_id, month, CAST(COALESCE(SUM(settlement), 0) AS DECIMAL(18,2)) AS settlement
  FROM ({VENDOR_SETTLEMENTS_MONTHLY_SQL}) s GROUP BY vendor_id, month),
balances AS (
  SELECT vendor_id, month, settlement, CAST(0 AS DECIMAL(18,2)) AS opening_balance FROM owed o
  WHERE month = (SELECT MIN(month) FROM owed f WHERE f.vendor_id = o.vendor_id)
  UNION ALL
  SELECT b.vendor_id, CAST(b.month + INTERVAL 1 MONTH AS DATE), COALESCE(o.settlement, 0), CAST(LEAST(b.opening_balance + b.settlement, 0) AS DECIMAL(18,2))
  FROM balances b LEFT JOIN owed o ON o.vendor_id = b.vendor_id AND o.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
  WHERE b.month < DATE '2025-12-01')
SELECT vendor_id, month, settlement, opening_balance, GREATEST(opening_balance + settlement, 0) AS payment, LEAST(opening_balance + settlement, 0) AS closing_balance,
  (SELECT MIN({TRIMMED.format(x='meta_value')}) FROM usermeta WHERE meta_key = 'pv_paypal' AND user_id = vendor_id) AS pay_to
FROM balances"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH RECURSIVE bought AS (SELECT DISTINCT o.ID AS post_id, p.ID AS product_id FROM order_itemmeta m JOIN order_items i USING (order_item_id)
  JOIN posts o ON o.ID = i.order_id AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed'
  JOIN posts p ON p.ID = TRY_CAST(m.meta_value AS BIGINT) AND p.post_type = 'product' WHERE m.meta_key = '_product_id'),
size AS (SELECT COUNT(DISTINCT post_id) AS n FROM bought),
common AS (SELECT product_id, COUNT(*) / ANY_VALUE(n) AS share FROM bought, size GROUP BY product_id HAVING COUNT(*) >= GREATEST(5, 0.001 * ANY_VALUE(n))),
sets AS (SELECT post_id, [product_id] AS products, product_id AS last, share AS chance FROM bought JOIN common USING (product_id)
  UNION ALL
  SELECT s.post_id, list_append(s.products, b.product_id), b.product_id, s.chance * c.share
  FROM sets s JOIN bought b ON b.post_id = s.post_id AND b.product_id > s.last JOIN common c ON c.product_id = b.product_id)
SELECT products, COUNT(*) AS orders, COUNT(*) / ANY_VALUE(n) / ANY_VALUE(chance) AS lift FROM sets, size WHERE len(products) > 1
GROUP BY products HAVING COUNT(*) >= GREATEST(5, 0.001 * ANY_VALUE(n))"""


def _first_value(key: str) -> str:
    return f"MIN(CASE WHEN meta_key = '{key}' AND {TRIMMED.format(x='meta_value')} IS NOT NULL THEN meta_value END)"


CUSTOMER_SPELLING_MATCHES_SQL = f"""
WITH billed AS (SELECT post_id, {_first_value('_billing_email')} AS email, {_first_value('_billing_first_name')} AS first,
    {_first_value('_billing_last_name')} AS last, {_first_value('_billing_country')} AS country FROM postmeta GROUP BY post_id),
people AS (SELECT DISTINCT lower({TRIMMED.format(x='email')}) AS email, lower({TRIMMED.format(x='country')}) AS country,
    regexp_replace(strip_accents(lower(first || last)), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS name
  FROM billed JOIN posts p ON p.ID = post_id AND p.post_type = 'shop_order' WHERE email IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL AND country IS NOT NULL)
SELECT a.email AS email_a, b.email AS email_b, CAST(MIN(levenshtein(a.name, b.name)) AS INTEGER) AS edits
FROM people a JOIN people b ON a.country = b.country AND a.email < b.email AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 1 GROUP BY a.email, b.email"""

REFUND_ALERTS_SQL = """
SELECT r.ID AS refund_id, o.ID AS order_id, o.post_date AS order_date, r.post_date AS refund_date, (epoch_us(r.post_date) - epoch_us(o.post_date)) // 1000000 AS seconds_after
FROM posts r JOIN posts o ON o.ID = r.post_parent AND o.post_type = 'shop_order'
WHERE r.post_type = 'shop_order_refund' AND r.post_date >= o.post_date AND r.post_date < o.post_date + INTERVAL 48 HOUR"""
