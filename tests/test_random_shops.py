"""Random small shops full of odd rows, reports compared with their plain-SQL statements.

Every row is made up for the test: repeated and missing attribute keys, NULL
and dirty number texts, orders exactly on period boundaries or undated,
refunds of any order, odd role texts.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same_rows, duck

from bazaarlens import jobs
from bazaarlens.plans import sql as report_sql
from bazaarlens.sources.shop import SCHEMAS

NUMBERS = ["1", "2", "3", " 2", "1.5", "12.5 EUR", "", None, "N/A", "-1", "0", "1,299.00", "4.1234", "7e1"]
ROLES = ['a:1:{s:6:"vendor";b:1;}', 'a:1:{s:14:"pending_vendor";b:1;}', 'a:1:{s:8:"customer";b:1;}',
         'a:1:{s:6:"Vendor";b:1;}', None, 'a:2:{s:6:"vendor";b:1;s:8:"customer";b:1;}']
STATUSES = ["wc-completed"] * 4 + ["wc-processing", "wc-refunded", "trash"]
DATES = [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1),
         dt.datetime(2022, 12, 31, 23, 59, 59), None]


def random_shop(seed: int):
    rng = random.Random(seed)
    stamp = dt.datetime(2020, 1, 1)
    users, usermeta, posts, items, itemmeta, postmeta = [], [], [], [], [], []
    for uid in range(1, 7):
        users.append((uid, f"u{uid}", f"u{uid}@example.invalid", stamp, rng.choice(["Ann", "Bob", "Cy", "ann "])))
        for _ in range(rng.choice([0, 1, 1, 2])):
            usermeta.append((uid, rng.choice(["wp_capabilities"] * 3 + ["wp_2_capabilities"]), rng.choice(ROLES)))
    next_id = 100
    products = []
    for _ in range(8):
        pid = next_id = next_id + 1
        products.append(pid)
        posts.append((pid, rng.randint(1, 7), None, f"P{pid}", "publish", 0, stamp, "product"))
        for _ in range(rng.choice([0, 1, 1, 2])):
            postmeta.append((pid, "_sku", rng.choice(["S-1", "S-2", "", " s"])))
    item_id = 1000

    def add_line(post_id, with_commission):
        nonlocal item_id
        item_id += 1
        items.append((item_id, "line", "line_item", post_id))
        keys = [("_product_id", lambda: str(rng.choice(products + [999]))), ("_qty", lambda: rng.choice(NUMBERS)),
                ("_line_total", lambda: rng.choice(NUMBERS))]
        if with_commission:
            keys.append(("_vendor_commission", lambda: rng.choice(NUMBERS)))
        for key, value in keys:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                row = (item_id, key, value())
                itemmeta.append(row)
                if rng.random() < 0.15:
                    itemmeta.append(row)

    for _ in range(25):
        oid = next_id = next_id + 1
        date = rng.choice(DATES + [dt.datetime(2023, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))] * 3)
        posts.append((oid, 0, date, "", rng.choice(STATUSES), 0, stamp, "shop_order"))
        for _ in range(rng.randint(0, 3)):
            add_line(oid, False)
        for key, values in [("_payment_method_title", ["Card", "card"]), ("_billing_first_name", ["Ed", None]),
                            ("_billing_last_name", ["Wu", ""]), ("_order_total", NUMBERS)]:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                postmeta.append((oid, key, rng.choice(values)))
        for _ in range(rng.randint(0, 2)):
            sub = next_id = next_id + 1
            posts.append((sub, rng.randint(1, 6), None, "", rng.choice(STATUSES), oid, stamp, "shop_order_vendor"))
            for _ in range(rng.randint(1, 3)):
                add_line(sub, True)
        if rng.random() < 0.4:
            ref = next_id = next_id + 1
            posts.append((ref, 0, rng.choice(DATES[:3]), "", "wc-completed", oid, stamp, "shop_order_refund"))
            for _ in range(rng.randint(1, 2)):
                add_line(ref, False)
    return {"users": users, "usermeta": usermeta, "posts": posts, "order_items": items,
            "order_itemmeta": itemmeta, "postmeta": postmeta}


CASES = [
    (jobs.report_by_product, report_sql.REPORT_BY_PRODUCT_SQL),
    (jobs.report_basic_by_product, report_sql.REPORT_BASIC_BY_PRODUCT_SQL),
    (jobs.report_by_vendor, report_sql.REPORT_BY_VENDOR_SQL),
    (jobs.report_by_vendor_one, report_sql.REPORT_BY_VENDOR_ONE_SQL),
    (jobs.report_by_order, report_sql.REPORT_BY_ORDER_SQL),
    (jobs.report_by_product_all_time, report_sql.REPORT_BY_PRODUCT_ALL_TIME_SQL),
    (jobs.report_by_vendor_monthly, report_sql.REPORT_BY_VENDOR_MONTHLY_SQL),
    (jobs.report_by_order_all_time, report_sql.REPORT_BY_ORDER_ALL_TIME_SQL),
    (jobs.line_facts_build, report_sql.LINE_FACTS_SQL),
]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reports_on_random_shops(spark, tmp_path, seed):
    folder = str(tmp_path / f"shop{seed}")
    for table, rows in random_shop(seed).items():
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    con = duck(folder)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), con, sql)
