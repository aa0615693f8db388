"""Hand-written shops with the expected report rows, one rule per case.

Names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import pytest
from small_shops import T, make_shop

from bazaarlens.functions.dates import Period
from bazaarlens.plans import reports

PERIOD = Period.of("2023-01-01", "2023-12-31")

USERS = [(1, "Alpha"), (2, "Beta"), (3, "Carol"), (4, "Delta")]
USERMETA = [
    (1, "wp_capabilities", 'a:1:{s:6:"vendor";b:1;}'),
    (2, "wp_capabilities", 'a:1:{s:14:"pending_vendor";b:1;}'),
    (3, "wp_capabilities", 'a:1:{s:8:"customer";b:1;}'),
    (4, "wp_capabilities", 'a:1:{s:6:"vendor";b:1;}'),
    (4, "wp_capabilities", 'a:1:{s:14:"pending_vendor";b:1;}'),
]

IN = T("2023-03-01 10:00:00")
POSTS = [
    # products: 11, 12, 16 by Alpha; 13 by a customer; 14 by a pending vendor; 15 by Delta
    (11, 1, None, "product", "publish", 0, "Kettle"),
    (12, 1, None, "product", "draft", 0, "Lamp"),
    (13, 3, None, "product", "publish", 0, "Mug"),
    (14, 2, None, "product", "publish", 0, "Nib"),
    (15, 4, None, "product", "publish", 0, "Oar"),
    (16, 1, None, "product", "publish", 0, "Pot"),
    # orders
    (100, 9, IN, "shop_order", "wc-completed", 0),
    (101, 9, T("2024-01-01 00:00:00"), "shop_order", "wc-completed", 0),
    (102, 9, T("2024-01-01 00:00:01"), "shop_order", "wc-completed", 0),
    (103, 9, IN, "shop_order", "wc-processing", 0),
    (104, 9, T("2022-06-01 09:00:00"), "shop_order", "wc-completed", 0),
    (105, 9, IN, "shop_order", "wc-completed", 0),
    (106, 9, IN, "shop_order", "wc-completed", 0),
    (107, 9, IN, "shop_order", "wc-completed", 0),
    (108, 9, IN, "shop_order", "wc-completed", 0),
    # vendor sub-orders (own status never checked)
    (200, 1, None, "shop_order_vendor", "wc-processing", 100),
    (201, 1, None, "shop_order_vendor", "wc-completed", 101),
    (202, 1, None, "shop_order_vendor", "wc-completed", 102),
    (203, 1, None, "shop_order_vendor", "wc-completed", 103),
    (204, 1, None, "shop_order_vendor", "wc-completed", 104),
    # refunds: 300 of order 100; 301 of the 2022 order, filed in 2023
    (300, 9, T("2023-08-01 00:00:00"), "shop_order_refund", "wc-completed", 100),
    (301, 9, T("2023-05-01 00:00:00"), "shop_order_refund", "wc-completed", 104),
]


def line(item, product, qty=None, total=None, commission=None):
    rows = [(item, "_product_id", str(product))]
    if qty is not None:
        rows.append((item, "_qty", qty))
    if total is not None:
        rows.append((item, "_line_total", total))
    if commission is not None:
        rows.append((item, "_vendor_commission", commission))
    return rows


ITEMS = [
    (1, 200), (2, 200), (3, 200), (4, 200), (5, 200), (6, 201), (7, 202), (8, 203), (9, 204),
    (10, 300), (11, 300), (12, 301), (13, 200, "shipping"),
    # customer order lines of order 100, and of orders 106 / 107
    (20, 100), (21, 100), (22, 100), (23, 100), (24, 106), (25, 107),
]
ITEMMETA = (
    line(1, 11, "2", "20", "16")          # sale 2 x 20, commission 16
    + line(2, 12, "1", "5")               # identical line twice, no commission
    + line(3, 12, "1", "5")
    + line(4, 14, None, "9", "7")         # no _qty: total and commission are dropped too
    + line(5, 13, "1", "10", "8")         # owner is not a vendor
    + line(6, 16, "3", "30", "24")        # order at exactly midnight after the period
    + line(7, 16, "5", "50", "40")        # one second later: outside
    + line(8, 11, "9", "90", "72")        # parent not completed
    + line(9, 11, "4", "40", "32")        # parent outside the period
    + line(10, 11, "-1", "-10")           # refund of order 100
    + line(11, 15, "-1", "-7")            # refund of a product never sold in the period
    + line(12, 11, "-5", "-50")           # refund filed in the period of a 2022 order
    + [(13, "cost", "4.00")]
    + line(20, 11, "2", "20") + line(21, 12, "1", "5") + line(22, 12, "1", "5") + line(23, 13, "1", "10")
    + line(24, 11, "1", "0")
    + line(25, 11, "1", "100")
)
POSTMETA = [
    (11, "_sku", "A-11"),
    (16, "_sku", "F-2"),
    (16, "_sku", "F-1"),
    (100, "_payment_method_title", "Card"), (100, "_billing_first_name", "Ann"),
    (100, "_billing_last_name", "Lee"), (100, "_order_total", "48.00"),
    (101, "_billing_first_name", "No"), (101, "_order_total", "30"),
    (105, "_payment_method_title", "Cash"), (105, "_billing_first_name", "Bo"),
    (105, "_billing_last_name", "Ng"), (105, "_order_total", "30"),
    (106, "_payment_method_title", "Cash"), (106, "_billing_first_name", "Cy"),
    (106, "_billing_last_name", "Ho"), (106, "_order_total", "12.5"),
    (107, "_payment_method_title", "Card"), (107, "_billing_first_name", "Di"),
    (107, "_billing_last_name", "Ma"), (107, "_order_total", "95"),
    (108, "_payment_method_title", "Card"), (108, "_billing_first_name", "Ed"), (108, "_order_total", "10"),
]


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, POSTS, ITEMS, ITEMMETA, POSTMETA, USERS, USERMETA)


def test_product_report_rules(shop):
    rows = {r.product_id: r.asDict() for r in reports.report_by_product(shop, PERIOD).collect()}
    assert sorted(rows) == [11, 12, 14, 15, 16]
    assert rows[11] == dict(
        product_id=11, product_name="Kettle", product_sku="A-11", vendor_id=1, vendor_name="Alpha",
        quantity_sold=2.0, quantity_refunded=-1.0, resulting_quantity=1.0, total_sold=20.0,
        total_refunded=10.0, resulting_total=10.0, vendor_payout=8.0, store_payout=2.0,
    )
    # identical lines of one order count once; no commission meta leaves the payouts NULL
    assert (rows[12]["quantity_sold"], rows[12]["total_sold"], rows[12]["quantity_refunded"]) == (1.0, 5.0, 0.0)
    assert rows[12]["vendor_payout"] is None and rows[12]["store_payout"] is None
    # a missing _qty nulls the rest of the line
    assert rows[14]["quantity_sold"] is None and rows[14]["total_sold"] is None
    assert rows[14]["vendor_name"] == "Beta"
    # refunds only, owner with two vendor role rows: everything doubled, payouts NULL
    assert (rows[15]["quantity_sold"], rows[15]["quantity_refunded"], rows[15]["resulting_quantity"]) == (0.0, -2.0, -2.0)
    assert (rows[15]["total_refunded"], rows[15]["resulting_total"], rows[15]["vendor_payout"]) == (14.0, -14.0, None)
    # two SKU rows double the sums; the order at midnight after the period counts
    assert rows[16]["product_sku"] == "F-1"
    assert (rows[16]["quantity_sold"], rows[16]["total_sold"], rows[16]["vendor_payout"], rows[16]["store_payout"]) == (
        6.0, 60.0, 48.0, 12.0)


def test_basic_report_is_net_quantity(shop):
    got = sorted((r.product_name, r.quantity_sold) for r in reports.report_basic_by_product(shop, PERIOD).collect())
    assert got == [("Kettle", 1.0), ("Lamp", 1.0), ("Nib", None), ("Oar", -2.0), ("Pot", 6.0)]


def test_vendor_report_skips_null_payouts(shop):
    rows = {r.vendor_id: r for r in reports.report_by_vendor(shop, PERIOD).collect()}
    alpha = rows[1]
    assert (alpha.items_sold, alpha.items_refunded, alpha.resulting_items_sold) == (9.0, -1.0, 8.0)
    assert (alpha.total_sold, alpha.total_refunded, alpha.resulting_total_sold) == (85.0, 10.0, 75.0)
    assert (alpha.vendor_payout, alpha.store_payout) == (56.0, 14.0)
    assert rows[2].items_sold is None and rows[2].vendor_payout is None
    assert (rows[4].resulting_items_sold, rows[4].resulting_total_sold) == (-2.0, -14.0)


def test_vendor_filter(shop):
    one = reports.report_by_product(shop, PERIOD, vendor=4).collect()
    assert [r.product_id for r in one] == [15]
    assert reports.report_by_product(shop, PERIOD, vendor=3).count() == 0
    assert reports.report_by_product(shop, PERIOD, vendor="0").count() == 5


def test_order_report_rules(shop):
    rows = {r.post_id: r.asDict() for r in reports.report_by_order(shop, PERIOD).collect()}
    # order 101 has no payment title; 102-104 are outside or not completed
    assert sorted(rows) == [100, 105, 106, 107, 108]
    assert rows[100] == dict(
        post_id=100, customer_name="Ann Lee", payment_method="Card", order_total=48.0, product_total=40.0,
        fee=8.0, refund_total=20.4, net_sale=27.6,
    )
    # no product lines: product total, fee, refund and net are NULL
    assert rows[105]["product_total"] is None and rows[105]["net_sale"] is None and rows[105]["fee"] is None
    # product total 0: ratio undefined, fee is the order total
    assert (rows[106]["fee"], rows[106]["refund_total"], rows[106]["net_sale"]) == (12.5, None, None)
    # order total below product total: negative fee
    assert rows[107]["customer_name"] == "Di Ma" and rows[107]["fee"] == -5.0
    # missing last name: NULL customer, and the order total after it in the chain is NULL too
    assert rows[108]["customer_name"] is None and rows[108]["order_total"] is None


def test_order_report_counts_identical_lines_twice(spark):
    shop = make_shop(
        spark,
        posts=[(1, 9, IN, "shop_order", "wc-completed", 0), (2, 9, None, "shop_order_refund", "wc-completed", 1)],
        items=[(10, 1), (11, 1), (12, 2)],
        itemmeta=line(10, 5, "1", "50") + line(11, 5, "1", "50") + line(12, 5, "-1", "-30"),
        postmeta=[(1, "_payment_method_title", "Card"), (1, "_billing_first_name", "Ed"),
                  (1, "_billing_last_name", "Wu"), (1, "_order_total", "110")],
        users=[], usermeta=[],
    )
    row = reports.report_by_order(shop, PERIOD).collect()[0]
    assert (row.product_total, row.fee, row.refund_total, row.net_sale) == (100.0, 10.0, 33.0, 77.0)


def test_repeated_attribute_rows_repeat_the_order(spark):
    shop = make_shop(
        spark,
        posts=[(1, 9, IN, "shop_order", "wc-completed", 0)],
        items=[(10, 1)],
        itemmeta=line(10, 5, "1", "50"),
        postmeta=[(1, "_payment_method_title", "Card"), (1, "_payment_method_title", "Card"),
                  (1, "_billing_first_name", "Ed"), (1, "_billing_last_name", "Wu"), (1, "_order_total", "50")],
        users=[], usermeta=[],
    )
    assert reports.report_by_order(shop, PERIOD).count() == 2


def test_bursts_of_copied_rows(spark):
    copies = 5000
    shop = make_shop(
        spark,
        posts=[(1, 9, IN, "shop_order", "wc-completed", 0), (2, 1, None, "shop_order_vendor", "wc-completed", 1),
               (11, 1, None, "product", "publish", 0, "Kettle")],
        items=[(10, 1), (20, 2)],
        itemmeta=line(10, 11, "2", "20") + line(20, 11, "2", "20", "16") + [(20, "_qty", "2")] * copies,
        postmeta=[(1, "_payment_method_title", "Card")] * copies
        + [(1, "_billing_first_name", "Ed"), (1, "_billing_last_name", "Wu"), (1, "_order_total", "20")],
        users=[(1, "Alpha")], usermeta=[(1, "wp_capabilities", 'a:1:{s:6:"vendor";b:1;}')],
    )
    product = reports.report_by_product(shop, PERIOD).collect()
    assert [(r.quantity_sold, r.total_sold, r.vendor_payout) for r in product] == [(2.0, 20.0, 16.0)]
    orders = reports.report_by_order(shop, PERIOD)
    assert orders.count() == copies
    assert orders.distinct().collect()[0].net_sale == 20.0
